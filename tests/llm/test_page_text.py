"""Visible text of pages whose tags are broken, hidden in part, or span columns. All pages are made up."""

from __future__ import annotations

import time

import pytest

from orderlake.llm.page_text import visible_text


@pytest.mark.parametrize("page, text", [
    ("<p title=Bob's>shown</p><p>it's me</p>", "shown\n\nit's me"),
    ('<a href="x"">shown</a> <a href="y">more</a>', "shown more"),
    ("<a title='a > b' class=\"it's\">x</a>", "x"),
    ("text <a href='never closed>lost</a>", "text"),
    ("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>", "yes"),
    ("<div style='display:none'>no <b style='visibility:visible'>no</b></div>yes", "yes"),
    ("<ul><li style='visibility:hidden'>no<span style='visibility:visible'>yes</span></ul>", "- yes"),
    ("<svg><title>no</title><text>yes</text></svg>", "yes"),
    ("1 < 2 <3", "1 < 2 <3"),
])
def test_tags_are_read_as_html_defines_them(page, text):
    assert visible_text(page) == text


def test_cells_after_a_wide_one_line_up():
    page = "<table><tr><td>a<td>bb<td>c<td>d<tr><td colspan=2>x<td>y<td>z<tr><td colspan=9999>all<tr><td>1<td>2<td colspan=0>3</table>"
    assert visible_text(page).split("\n") == ["a | bb | c | d", "x      | y | z", "all", "1 | 2  | 3"]


@pytest.mark.parametrize("piece", ["<b ", "<font>", "<div>", "<a ='", "<p><button><div>", "<td colspan=1000>", "</i>", "<li>", "<!", "= "])
def test_long_broken_pages_take_seconds(piece):
    start = time.monotonic()
    visible_text(piece * (1_000_000 // len(piece)) + "end")
    assert time.monotonic() - start < 20
