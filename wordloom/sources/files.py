"""Readers for text-file inputs: line documents, file documents, labeled lines, lists, graph CSVs.

These turn files into the tables the jobs take.  Identifiers are assigned
once at read time from the file path and line position, so they do not
depend on how Spark splits the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordloom.functions.text import label_of_path


def read_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(doc_id, path, label, text): one document per file; the parent folder is the label.

    ``doc_id`` is a 64-bit hash of the file path, stable across reads.
    """
    raw = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))
    return raw.select(F.xxhash64("path").alias("doc_id"), "path", label_of_path("path").alias("label"), "text")


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(doc_id, path, line_no, text): one document per line; blank lines count, the end of the last line adds none.

    A large file is read by several tasks, each with a split of it.  Lines are
    counted once per split, and numbered from 0 by those counts, so the numbers
    do not depend on the splits; ``doc_id`` combines the path hash and the number.
    """
    place = F.monotonically_increasing_id()
    lines = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"), place.alias("place"),
        F.regexp_replace("value", "\r$", "").alias("text"),
    )
    # One row for each split of a file.
    splits = lines.groupBy("path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.coalesce(F.sum("lines").over(Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = splits.select("path", "split", "first", before.alias("before"))
    numbered = lines.join(splits, ["path", "split"]).withColumn("line_no", F.col("before") + F.col("place") - F.col("first"))
    return numbered.select(F.xxhash64("path", "line_no").alias("doc_id"), "path", "line_no", "text")


def read_labeled(spark: SparkSession, paths: str | list[str], sep: str = ":") -> DataFrame:
    """(doc_id, path, line_no, label, body) from lines of 'label<sep>text', split at the first separator."""
    lines = read_lines(spark, paths)
    at = F.instr("text", sep)
    label = F.when(at > 0, F.substring("text", F.lit(1), at - 1)).otherwise(F.col("text"))
    body = F.when(at > 0, F.substring("text", at + len(sep), F.length("text")))
    return lines.select("doc_id", "path", "line_no", label.alias("label"), body.alias("body"))


def read_wordlist(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(word, ord): words of a list split on line ends and commas, trimmed, with their first position."""
    files = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value")
    words = files.select("path", F.posexplode(F.split("value", r"[,\r\n]+")).alias("pos", "word"))
    words = words.select(F.trim("word").alias("word"), (F.col("pos") + 1).alias("ord")).filter(F.col("word") != "")
    return words.groupBy("word").agg(F.min("ord").cast("int").alias("ord"))


# Column layouts of the graph's comma-separated files (no header rows).
KG_FILE_SCHEMAS = {
    "classes": "class string",
    "object_properties": "property string, domain string, range string, trait string",
    "data_properties": "property string, domain string, datatype string",
    "individuals": "class string, individual string",
    "facts": "subject string, predicate string, object string, kind string",
}


def read_kg_tables(spark: SparkSession, folder: str, names: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The five graph CSV files of a folder, by role; ``names`` maps a role to its file name."""
    files = names or {role: role for role in KG_FILE_SCHEMAS}
    return {role: spark.read.schema(KG_FILE_SCHEMAS[role]).csv(f"{folder.rstrip('/')}/{files[role]}")
            for role in KG_FILE_SCHEMAS}


def kg_tables_as_graph(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(axioms, types, facts) in the stored graph layout from the five CSV tables.

    A trait 'Func' adds a functional axiom; 'InvOf:<q>' adds an inverse
    property q with domain and range swapped.
    """
    cls = tables["classes"].select(F.lit("class").alias("kind"), F.col("class").alias("a"), F.lit(None).cast("string").alias("b"))
    op = tables["object_properties"]
    inv_name = F.regexp_extract("trait", r"^InvOf:(.*)$", 1)
    inv = op.filter(inv_name != "").select(inv_name.alias("q"), "property", "domain", "range")
    ax = [cls,
          op.select(F.lit("object_property").alias("kind"), F.col("property").alias("a"), F.lit(None).cast("string").alias("b")),
          op.select(F.lit("domain").alias("kind"), F.col("property").alias("a"), F.col("domain").alias("b")),
          op.select(F.lit("range").alias("kind"), F.col("property").alias("a"), F.col("range").alias("b")),
          op.filter(F.col("trait") == "Func").select(F.lit("functional").alias("kind"), F.col("property").alias("a"),
                                                     F.lit(None).cast("string").alias("b")),
          inv.select(F.lit("object_property").alias("kind"), F.col("q").alias("a"), F.lit(None).cast("string").alias("b")),
          inv.select(F.lit("inverse").alias("kind"), F.col("q").alias("a"), F.col("property").alias("b")),
          inv.select(F.lit("domain").alias("kind"), F.col("q").alias("a"), F.col("range").alias("b")),
          inv.select(F.lit("range").alias("kind"), F.col("q").alias("a"), F.col("domain").alias("b"))]
    dp = tables["data_properties"]
    ax += [dp.select(F.lit("data_property").alias("kind"), F.col("property").alias("a"), F.lit(None).cast("string").alias("b")),
           dp.select(F.lit("domain").alias("kind"), F.col("property").alias("a"), F.col("domain").alias("b")),
           dp.select(F.lit("datatype").alias("kind"), F.col("property").alias("a"), F.col("datatype").alias("b"))]
    axioms = ax[0]
    for part in ax[1:]:
        axioms = axioms.unionByName(part)
    types = tables["individuals"].select("individual", "class")
    facts = tables["facts"].select("subject", "predicate", "object", "kind")
    return axioms.distinct(), types.distinct(), facts
