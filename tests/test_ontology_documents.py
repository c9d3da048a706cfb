from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pytest

from tests.oracle import duck_rows
from wordloom.sources.ontology_documents import MALFORMED, SKIPPED, axiom_rows, ontology_documents_job

HEAD = '<?xml version="1.0"?><Ontology xmlns="http://www.w3.org/2002/07/owl#">'


def test_axioms_of_a_document():
    # A made-up document with both name forms, a nested expression, a comment and an unknown axiom.
    body = HEAD + """<!-- note --><ClassAssertion><Class IRI="http://x.org/o#team"/><NamedIndividual abbreviatedIRI="x:Anfen"/></ClassAssertion>
      <DataPropertyAssertion><DataProperty IRI="#age"/><NamedIndividual IRI="#A"/><Literal datatypeIRI="d">4 &lt; 5</Literal></DataPropertyAssertion>
      <DataPropertyAssertion><DataProperty IRI="#nickname"/><NamedIndividual IRI="#A"/><Literal/></DataPropertyAssertion>
      <SubClassOf><Class IRI="#a"/><ObjectSomeValuesFrom><ObjectProperty IRI="#p"/><Class IRI="#b"/></ObjectSomeValuesFrom></SubClassOf>
      <DisjointClasses><Class IRI="#a"/><Class IRI="#b"/></DisjointClasses></Ontology>"""
    assert axiom_rows(body) == [
        ("type", "Anfen", None, "team"), ("Data", "A", "age", "4 < 5"), ("Data", "A", "nickname", ""),
        (SKIPPED, None, None, None), (SKIPPED, None, None, None),
    ]
    for broken in (None, "", body[:-20], "text"):
        assert axiom_rows(broken) == [(MALFORMED, None, None, None)]
    assert axiom_rows(HEAD + "</Ontology>") == []


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_facts_of_stored_documents(spark, data_root, folder, tmp_path):
    """Facts between individuals, found by a pattern in the whole documents, and all set-aside documents."""
    data_dir = f"{data_root}/{folder}"
    _, documents = duck_rows(data_dir, "SELECT onto_id, body FROM ontology_documents")
    pattern = re.compile(r'<ObjectPropertyAssertion>\s*<\w+ IRI="[^"#]*#([^"]*)"/>\s*<\w+ IRI="[^"#]*#([^"]*)"/>\s*<\w+ IRI="[^"#]*#([^"]*)"/>')
    expected = defaultdict(set)
    broken = {i for i, body in documents if body is None or not body.rstrip().endswith("</Ontology>")}
    for i, body in documents:
        for p, a, b in pattern.findall(body or "") if i not in broken else ():
            expected[unescape(a), unescape(p), unescape(b)].add(i)
    out = str(tmp_path / "o")
    found = ontology_documents_job(spark, data_dir, out).collect()
    assert {(r.a, r.p, r.b): r.docs for r in found if r.kind == "Obj"} == {k: len(v) for k, v in expected.items()}
    assert len({r[:4] for r in found}) == len(found)
    assert {r[0] for r in spark.read.parquet(f"{out}/malformed").collect()} == broken
