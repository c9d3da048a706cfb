"""OWL/XML export and import of a graph's assertions with Spark's XML source.

Every assertion kind maps to one OWL/XML element.  Each kind is written to
its own folder with that element as the row tag and ``Ontology`` (with the
ontology IRI) as the root tag, so every part file is a complete OWL/XML
document of the same ontology, written in parallel; together the folders
hold the whole ontology.  Names become IRIs ``<prefix>#<url-encoded name>``
and are decoded on import, so any name survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.lookup import small

OWL_NS = "http://www.w3.org/2002/07/owl#"
DEFAULT_PREFIX = "http://example.org/wordloom/ontology"

# Assertion kind -> (OWL/XML element, child elements in order).  Each child
# carries assertion column a, p or b; "ab" is two same-named children holding
# a then b, whose order the XML source keeps.
ELEMENTS = {
    "class": ("Declaration", [("Class", "a")]),
    "object_property": ("Declaration", [("ObjectProperty", "a")]),
    "data_property": ("Declaration", [("DataProperty", "a")]),
    "subclass": ("SubClassOf", [("Class", "ab")]),
    "equivalent": ("EquivalentClasses", [("Class", "ab")]),
    "domain": ("ObjectPropertyDomain", [("ObjectProperty", "a"), ("Class", "b")]),
    "data_domain": ("DataPropertyDomain", [("DataProperty", "a"), ("Class", "b")]),
    "range": ("ObjectPropertyRange", [("ObjectProperty", "a"), ("Class", "b")]),
    "datatype": ("DataPropertyRange", [("DataProperty", "a"), ("Datatype", "b")]),
    "functional": ("FunctionalObjectProperty", [("ObjectProperty", "a")]),
    "inverse": ("InverseObjectProperties", [("ObjectProperty", "ab")]),
    "subproperty": ("SubObjectPropertyOf", [("ObjectProperty", "ab")]),
    "transitive": ("TransitiveObjectProperty", [("ObjectProperty", "a")]),
    "type": ("ClassAssertion", [("Class", "b"), ("NamedIndividual", "a")]),
    "Obj": ("ObjectPropertyAssertion", [("ObjectProperty", "p"), ("NamedIndividual", "ab")]),
    "Data": ("DataPropertyAssertion", [("DataProperty", "p"), ("NamedIndividual", "a"), ("Literal", "b")]),
}


def _iri(prefix: str, name: Column) -> Column:
    return F.concat(F.lit(prefix + "#"), F.url_encode(name))


def _name(iri: Column) -> Column:
    return F.url_decode(F.substring_index(iri, "#", -1))


def _root_tag(prefix: str) -> str:
    return f'Ontology xmlns="{OWL_NS}" ontologyIRI="{prefix}"'


def _row(kind: str, prefix: str) -> Column:
    _, children = ELEMENTS[kind]
    fields = []
    for child, source in children:
        if child == "Literal":
            fields.append(F.struct(F.col("b").alias("_VALUE")).alias(child))
        elif source == "ab":
            fields.append(F.array(F.struct(_iri(prefix, F.col("a")).alias("_IRI")),
                                  F.struct(_iri(prefix, F.col("b")).alias("_IRI"))).alias(child))
        elif child == "Datatype":
            fields.append(F.struct(F.concat(F.lit("xsd:"), F.col("b")).alias("_abbreviatedIRI")).alias(child))
        else:
            fields.append(F.struct(_iri(prefix, F.col(source)).alias("_IRI")).alias(child))
    return F.struct(*fields)


def _with_export_kind(assertions: DataFrame) -> DataFrame:
    """Domains of declared data properties become ``data_domain``."""
    data_props = assertions.filter(F.col("kind") == "data_property").select(F.col("a").alias("_dp")).distinct()
    marked = assertions.join(small(data_props), assertions["a"] == data_props["_dp"], "left")
    kind = F.when((F.col("kind") == "domain") & F.col("_dp").isNotNull(), F.lit("data_domain")).otherwise(F.col("kind"))
    return marked.withColumn("kind", kind).drop("_dp")


def write_owl(assertions: DataFrame, path: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Write (kind, a, p, b) assertions as OWL/XML; returns (kind, element, rows) written."""
    marked = _with_export_kind(assertions).cache()
    counts = []
    for kind, (element, _) in ELEMENTS.items():
        rows = marked.filter(F.col("kind") == kind).select(_row(kind, prefix).alias("r")).select("r.*")
        rows.write.format("xml").option("rootTag", _root_tag(prefix)).option("rowTag", element).mode(
            "errorifexists").save(f"{path}/{kind}")
        counts.append((kind, element))
    spark = assertions.sparkSession
    written = marked.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame(counts, "kind string, element string")
    result = names.join(written, "kind", "left").fillna(0, subset=["rows"])
    out = result.collect()
    marked.unpersist()
    return spark.createDataFrame(out, result.schema)


def _read_kind(spark: SparkSession, path: str, kind: str) -> DataFrame:
    element, children = ELEMENTS[kind]
    fields = []
    for child, source in children:
        if child == "Literal":
            fields.append(f"{child} struct<_VALUE: string>")
        elif source == "ab":
            fields.append(f"{child} array<struct<_IRI: string>>")
        elif child == "Datatype":
            fields.append(f"{child} struct<_abbreviatedIRI: string>")
        else:
            fields.append(f"{child} struct<_IRI: string>")
    df = spark.read.format("xml").option("rowTag", element).schema(", ".join(fields)).load(f"{path}/{kind}")
    cols = {"a": F.lit(None).cast("string"), "p": F.lit(None).cast("string"), "b": F.lit(None).cast("string")}
    for child, source in children:
        if child == "Literal":
            cols["b"] = F.coalesce(F.col(f"{child}._VALUE"), F.lit(""))
        elif child == "Datatype":
            cols["b"] = F.regexp_replace(F.col(f"{child}._abbreviatedIRI"), "^xsd:", "")
        elif source == "ab":
            cols["a"] = _name(F.col(child)[0]["_IRI"])
            cols["b"] = _name(F.col(child)[1]["_IRI"])
        else:
            cols[source] = _name(F.col(f"{child}._IRI"))
    out_kind = "domain" if kind == "data_domain" else kind
    return df.select(F.lit(out_kind).alias("kind"), cols["a"].alias("a"), cols["p"].alias("p"), cols["b"].alias("b"))


def read_owl(spark: SparkSession, path: str) -> DataFrame:
    """Read the folders written by ``write_owl`` back into (kind, a, p, b) assertions."""
    parts = [_read_kind(spark, path, kind) for kind in ELEMENTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
