"""Dump reading: declared schema, malformed elements, file and element routes."""

import bz2
import os
import xml.etree.ElementTree as ET

import pytest

from linkrank.operators.edges import distinct_edges
from linkrank.operators.pages import page_edges
from linkrank.plans import jobs
from linkrank.sources.files import read_lines

SAMPLE_DUMP = """<mediawiki>
  <page><title>Oak</title><revision><text xml:space="preserve">[[Elm]] [[Elm|elms]] [[1999]]
[[Category:Trees]] [[File:oak.png]] [[Elm#Bark]]</text></revision></page>
  <page><title>Elm</title><revision><text xml:space="preserve">[[Oak]]</text></revision></page>
  <page><title>1999</title><revision><text xml:space="preserve">[[2000]] [[Paris, Texas]]</text></revision></page>
  <page><title>2000</title><revision><text>[[1999]]</text></revision></page>
  <page><title>Plain</title><revision><text xml:space="preserve">salt &amp; pepper</text></revision></page>
  <page><title>Empty</title><revision><text xml:space="preserve" /></revision></page>
</mediawiki>
"""


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def python_parse(xml: str):
    """Well-formedness and fields by the standard library parser, for comparison."""
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None
    title = root.findtext("title")
    revs = root.findall("revision")
    text = revs[-1].findtext("text") if revs else None
    text = None if text is None or text.strip() == "" else text.strip()
    return (title.strip() if title is not None else None, text)


def test_dump_to_ranks_stages_through_files(spark, scratch):
    folder = write(f"{scratch}/dump", "part1.xml", SAMPLE_DUMP)
    jobs.dump_to_ranks(spark, folder, f"{scratch}/staged", f"{scratch}/ranks")
    staged = sorted(r.value for r in read_lines(spark, f"{scratch}/staged").collect())
    assert "1999\t2000" in staged and "Oak\telm" in staged
    lines = sorted(r.value for r in read_lines(spark, f"{scratch}/ranks").collect())
    assert [line.rsplit(",", 1)[0] for line in lines] == ["(1999", "(2000", "(paris, texas"]
    with pytest.raises(Exception):
        jobs.edges_to_ranks(spark, f"{scratch}/staged", f"{scratch}/ranks")
