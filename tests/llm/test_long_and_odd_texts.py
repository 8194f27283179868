"""Texts with very many matches and pages that leave out what HTML lets them leave out; all made up here."""

from __future__ import annotations

import re

import pytest

from shopflow.llm.main_text import main_text
from shopflow.llm.secret_scan import find_secrets, scan_secrets

ARTICLE = "A long enough article text, which stands in a paragraph of its own. " * 5


@pytest.mark.parametrize("page", [
    "<html><head><title>Title</title><body><p>{}</p></body></html>",
    "<title>Title</title><head><meta charset=utf-8><p>{}</p>",
    "<head><title>Title</title>{}",
    '<body><svg width="1"/><p>{}</p>',
    '<body><svg><path d="1"/><circle r="1"/></svg><p>{}</p>',
    "<body><div/><p>{}</p></div>",
])
def test_pages_without_end_tags_keep_their_article(page):
    assert main_text(page.format(ARTICLE)) == ARTICLE.strip()


def test_many_secrets_in_one_text(spark):
    # Made-up credentials.
    text = " ".join(f"password=pass{i:012d}é" for i in range(100_000))
    found = scan_secrets(find_secrets(spark.createDataFrame([(1, text), (2, "x token: abcdefabcdefabcd")], "doc_id long, text string")))
    spans = {r.doc_id: [(s.start, s.end) for s in r.certain if s.kind == "assign"] for r in found.collect()}
    assert spans == {1: [match.span() for match in re.finditer(r"password=pass\d+", text)], 2: [(2, 25)]}


def test_a_part_inside_an_address_does_not_hide_the_address(spark):
    # A made-up address and password.
    address = "https://example.org/?user=bob&" + "x" * 300
    rows = [(1, f"{address} password: short1"), (2, "nothing else but password: short1")]
    found = {r.doc_id: r.all_text for r in scan_secrets(find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert f"short_secret:{len(address) + 1}:{len(rows[0][1])}" in found[1] and found[2] == ""
