"""Reading OWL/XML documents that other tools wrote.

Such a document mixes axioms of all kinds in any order, names things by full or
abbreviated IRIs, and may hold axioms beyond the ones this library uses.  Each
document is parsed where it is read; its axioms are ordinary rows from there on.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.session import work_path
from wordloom.sources.sinks import save_table
from wordloom.sources.tables import read_table

# Axiom and its parts in document order -> the assertion's kind, and the column that each part fills.
AXIOMS = {
    ("Declaration", "Class"): ("class", "a"),
    ("Declaration", "ObjectProperty"): ("object_property", "a"),
    ("Declaration", "DataProperty"): ("data_property", "a"),
    ("SubClassOf", "Class", "Class"): ("subclass", "ab"),
    ("EquivalentClasses", "Class", "Class"): ("equivalent", "ab"),
    ("SubObjectPropertyOf", "ObjectProperty", "ObjectProperty"): ("subproperty", "ab"),
    ("InverseObjectProperties", "ObjectProperty", "ObjectProperty"): ("inverse", "ab"),
    ("ObjectPropertyDomain", "ObjectProperty", "Class"): ("domain", "ab"),
    ("DataPropertyDomain", "DataProperty", "Class"): ("domain", "ab"),
    ("ObjectPropertyRange", "ObjectProperty", "Class"): ("range", "ab"),
    ("DataPropertyRange", "DataProperty", "Datatype"): ("datatype", "ab"),
    ("FunctionalObjectProperty", "ObjectProperty"): ("functional", "a"),
    ("TransitiveObjectProperty", "ObjectProperty"): ("transitive", "a"),
    ("ClassAssertion", "Class", "NamedIndividual"): ("type", "ba"),
    ("ObjectPropertyAssertion", "ObjectProperty", "NamedIndividual", "NamedIndividual"): ("Obj", "pab"),
    ("DataPropertyAssertion", "DataProperty", "NamedIndividual", "Literal"): ("Data", "pab"),
}

SKIPPED, MALFORMED = "skipped", "malformed"
_ROW = "onto_id long, kind string, a string, p string, b string"


def _tag(element: ElementTree.Element) -> str:
    return element.tag.rsplit("}", 1)[-1]


def _name(part: ElementTree.Element) -> str | None:
    """The name that a part refers to, or a literal's text; None if it names nothing."""
    if _tag(part) == "Literal":
        return part.text or ""
    if "IRI" in part.attrib:
        return part.attrib["IRI"].partition("#")[2] or None
    return part.attrib.get("abbreviatedIRI", "").partition(":")[2] or None


def axiom_rows(body: str | None) -> list[tuple[str, str | None, str | None, str | None]]:
    """(kind, a, p, b) of each axiom of a document; other axioms are ``skipped``, an unreadable document ``malformed``."""
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return [(MALFORMED, None, None, None)]
    rows = []
    for axiom in root:
        kind, columns = AXIOMS.get((_tag(axiom), *map(_tag, axiom)), (SKIPPED, ""))
        names = dict(zip(columns, map(_name, axiom), strict=False))
        if None in names.values():
            kind, names = SKIPPED, {}
        rows.append((kind, names.get("a"), names.get("p"), names.get("b")))
    return rows


def read_documents(documents: DataFrame) -> DataFrame:
    """(onto_id, kind, a, p, b) for each axiom of documents (onto_id, body)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for onto_id, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                kinds, *names = zip(*found, strict=True) if (found := axiom_rows(body)) else ((), (), (), ())
                columns = [pa.array([onto_id] * len(kinds), pa.int64()), *(pa.array(x, pa.string()) for x in (kinds, *names))]
                yield pa.RecordBatch.from_arrays(columns, ["onto_id", "kind", "a", "p", "b"])

    return documents.select("onto_id", "body").mapInArrow(run, _ROW)


def ontology_documents_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(kind, a, p, b, docs): what all documents state, and how many of them state it.

    Below ``out_dir``, ``axioms`` holds the axioms of each document, ``malformed``
    the ids of null and unreadable documents, and ``skipped`` how many axioms of
    each document have no place in the graph.
    """
    root = out_dir or work_path(spark, "ontology-documents")
    rows = save_table(read_documents(read_table(spark, data_dir, "ontology_documents")), f"{root}/axioms")
    save_table(rows.filter(F.col("kind") == MALFORMED).select("onto_id"), f"{root}/malformed")
    save_table(rows.filter(F.col("kind") == SKIPPED).groupBy("onto_id").agg(F.count(F.lit(1)).alias("axioms")), f"{root}/skipped")
    stated = rows.filter(~F.col("kind").isin(MALFORMED, SKIPPED)).distinct()
    return stated.groupBy("kind", "a", "p", "b").agg(F.count(F.lit(1)).alias("docs"))
