"""Structured Streaming jobs over stored tables read as streams.

Each job reads a table folder as a file stream (micro-batches of bounded bytes),
keeps its progress and state in a checkpoint under the shared checkpoint
folder, and writes to a sink that tolerates replays:

- aggregates run in update mode, and each batch adds only its changed rows to a
  table read by newest row (replaying a batch stores the same rows again);
- appends go to Spark's file sink, whose commit log makes them exactly once, or
  to a stored table that knows the last batch it took.

``run_until_caught_up`` drives a query with an available-now trigger, so the
same code serves a continuous deployment (another trigger) and a catch-up
run.  Restarting with the same folders resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import label_of_path, whitespace_words
from wordloom.plans.knowledge_graph import fact_closure
from wordloom.plans.lexical import parse_replies
from wordloom.plans.questions import KG_WHO_ANSWERS_SQL, STORED_ANSWERS_SQL, route_expr, who_links
from wordloom.session import work_path
from wordloom.sources.sinks import save_table
from wordloom.sources.store import append, is_file, merge_distinct, read_current, read_newest, upsert
from wordloom.sources.tables import read_table, table_path

# Bytes of stored files in one micro-batch, about.  Every batch opens the whole state and
# commits once, so their number must follow the data, not the number of files it came in.
BATCH_BYTES = 1 << 30


def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream path for a table: a folder as is, a single file as a glob of itself."""
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as a stream, with the schema of its stored files."""
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(stream_path(spark, path))


def run_until_caught_up(query_builder) -> None:
    """Start a streaming writer with an available-now trigger and wait for it."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()


def _upsert_sink(df: DataFrame, root: str, keys: list[str]):
    def each(batch: DataFrame, epoch_id: int) -> None:
        upsert(batch, f"{root}/table", keys)

    return df.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint").foreachBatch(each)


def _result(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    current = read_newest(spark, f"{root}/table", keys)
    return current if current is not None else spark.createDataFrame([], schema)


# ------------------------------------------------------------------ UTC times

def _utc_hour(column: str):
    """The start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(column) / 3_600_000_000) * 3_600_000_000)


def _utc_day(column: str):
    """The UTC date, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(column) / 86_400_000_000).cast("int"))


# --------------------------------------------------------------- route counts

def route_counts_hourly(questions: DataFrame) -> DataFrame:
    """(window_start, route, n) per hour of asking; valid for streams and tables."""
    routed = questions.filter(F.col("question").isNotNull()).select(
        _utc_hour("asked_at").alias("window_start"), route_expr(F.col("question")).alias("route"))
    return routed.groupBy("window_start", "route").agg(F.count(F.lit(1)).alias("n"))


def stream_route_counts_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly routed-question counts, maintained as questions arrive."""
    root = out_dir or work_path(spark, "route_counts_hourly")
    counts = route_counts_hourly(table_stream(spark, table_path(data_dir, "questions")))
    run_until_caught_up(_upsert_sink(counts, root, ["window_start", "route"]))
    return _result(spark, root, ["window_start", "route"], "window_start timestamp, route string, n bigint")


# ------------------------------------------------------------ extraction dedup

EXTRACTION_COLUMNS = ["doc_id", "sent_id", "subject", "predicate", "object", "confidence", "extracted_at"]


def stream_extraction_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append each extraction row once, however often or late it arrives.

    Rows are equal if all seven columns are.  The table itself is the memory of
    what was loaded: each batch is compared with the stored rows of its own time
    range, so no state grows with the stream, and a replayed batch adds nothing.
    """
    root = out_dir or work_path(spark, "extraction_dedup")
    rows = table_stream(spark, table_path(data_dir, "extractions")).select(*EXTRACTION_COLUMNS)

    def each(batch: DataFrame, epoch_id: int) -> None:
        if not batch.isEmpty():
            merge_distinct(batch, f"{root}/table", time="extracted_at")

    run_until_caught_up(rows.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(each))
    stored = read_current(spark, f"{root}/table")
    return stored if stored is not None else spark.createDataFrame([], rows.schema)


# ---------------------------------------------------------- subject first seen

def subject_first_seen(extractions: DataFrame) -> DataFrame:
    return extractions.groupBy("subject").agg(F.min("extracted_at").alias("first_at"), F.count(F.lit(1)).alias("n"))


def stream_subject_first_seen(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per subject: first extraction time and row count, upserted per batch."""
    root = out_dir or work_path(spark, "subject_first_seen")
    agg = subject_first_seen(table_stream(spark, table_path(data_dir, "extractions")))
    run_until_caught_up(_upsert_sink(agg, root, ["subject"]))
    return _result(spark, root, ["subject"], "subject string, first_at timestamp, n bigint")


# --------------------------------------------------------- group activity daily

def group_activity_daily(corpus: DataFrame) -> DataFrame:
    days = corpus.select(
        _utc_day("added_at").alias("day"), label_of_path("path").alias("label"),
        F.coalesce(F.array_size(whitespace_words("body")), F.lit(0)).cast("long").alias("w"))
    return days.groupBy("day", "label").agg(F.count(F.lit(1)).alias("messages"), F.sum("w").alias("words"))


def stream_group_activity_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily messages and words per newsgroup, upserted per batch."""
    root = out_dir or work_path(spark, "group_activity_daily")
    agg = group_activity_daily(table_stream(spark, table_path(data_dir, "corpus")))
    run_until_caught_up(_upsert_sink(agg, root, ["day", "label"]))
    return _result(spark, root, ["day", "label"], "day date, label string, messages bigint, words bigint")


# --------------------------------------------------------- concept edge ingest

def stream_concept_edges_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse incoming replies to edge rows; null or invalid replies go to quarantine."""
    root = out_dir or work_path(spark, "concept_edges_ingest")
    parsed = parse_replies(table_stream(spark, table_path(data_dir, "concept_responses")))
    edges = parsed.filter("valid").select("resp_id", F.posexplode("edges").alias("idx", "e")).select(
        "resp_id", F.col("idx").cast("int"), F.col("e.start").alias("start"), F.col("e.rel").alias("rel"),
        F.col("e.end").alias("end"), F.col("e.weight").alias("weight"))
    bad = parsed.filter(~F.col("valid")).select("resp_id", "probe", "fetched_at", "body")
    for df, name in ((edges, "edges"), (bad, "quarantine")):
        writer = df.writeStream.format("parquet").option("path", f"{root}/{name}").option(
            "checkpointLocation", f"{root}/checkpoint-{name}").outputMode("append")
        run_until_caught_up(writer)
    return spark.read.parquet(f"{root}/edges")


# ---------------------------------------------------------- question answering

def answer_batch(questions: DataFrame, stored: DataFrame, graph: DataFrame, axioms: DataFrame) -> DataFrame:
    """(q_id, question, source, answer): every answer to each question; one row of nulls if there is none.

    ``stored`` holds (key, answer) by lower-cased question, ``graph`` (predicate,
    value, subject) by property and lower-cased object.  The graph is asked only
    where no stored answer fits.  A question text is looked up once, however
    often it was asked.
    """
    texts = questions.select(F.lower("question").alias("key")).filter("key IS NOT NULL").distinct()
    known = texts.join(stored, "key").select("key", F.lit("stored").alias("source"), "answer")
    others = texts.join(stored, "key", "left_anti").select(F.col("key").alias("q_id"), F.col("key").alias("question"))
    found = who_links(others, axioms).join(graph, ["predicate", "value"])
    found = found.select(F.col("q_id").alias("key"), F.lit("graph").alias("source"), F.col("subject").alias("answer")).distinct()
    asked = questions.select("q_id", "question", F.lower("question").alias("key"))
    return asked.join(known.unionByName(found), "key", "left").select("q_id", "question", "source", "answer")


def stream_question_answering(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(q_id, source, answer): answers to questions as they arrive, from stored answers or else the graph.

    Questions that stay open, null ones included, go to the table ``open``.
    The closed graph and the stored answers are prepared once per start.  Each
    question is answered by itself, so order and grouping of arrivals do not
    matter; both tables know the last batch they took, so a restart neither
    loses nor repeats a row.
    """
    root, prepared = out_dir or work_path(spark, "question_answering"), work_path(spark, "answer_sources")
    axioms = read_table(spark, data_dir, "kg_axioms")
    stored = read_table(spark, data_dir, "stored_answers").filter("question IS NOT NULL AND answer IS NOT NULL")
    stored = save_table(stored.select(F.lower("question").alias("key"), "answer").distinct(), f"{prepared}/stored")
    graph = fact_closure(read_table(spark, data_dir, "kg_facts"), axioms)
    graph = save_table(graph.select("predicate", F.lower("object").alias("value"), "subject").distinct(), f"{prepared}/graph")

    def each(batch: DataFrame, epoch_id: int) -> None:
        answered = answer_batch(batch, stored, graph, axioms).persist()
        append(answered.filter("source IS NOT NULL").select("q_id", "source", "answer"), f"{root}/answers", epoch_id)
        append(answered.filter("source IS NULL").select("q_id", "question"), f"{root}/open", epoch_id)
        answered.unpersist()

    questions = table_stream(spark, table_path(data_dir, "questions")).select("q_id", "question")
    run_until_caught_up(questions.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(each))
    answers = read_current(spark, f"{root}/answers")
    return answers if answers is not None else spark.createDataFrame([], "q_id bigint, source string, answer string")


# SQL stating the final tables, over the whole stored input.
STREAM_ROUTE_COUNTS_SQL = r"""
WITH w AS (SELECT asked_at, regexp_extract_all(upper(question), '\p{L}+') AS ws FROM questions WHERE question IS NOT NULL)
SELECT date_trunc('hour', asked_at) AS window_start, CASE
  WHEN list_contains(ws, 'WHO') OR list_contains(ws, 'PERSON') THEN 'PERSON'
  WHEN list_contains(ws, 'WHERE') OR list_contains(ws, 'LOCATION') THEN 'LOCATION'
  WHEN list_contains(ws, 'WHICH') OR list_contains(ws, 'ORGANIZATION') THEN 'ORGANIZATION'
  WHEN list_contains(ws, 'SIGNIFICANT') OR list_contains(ws, 'TOP') THEN 'TOP_TERMS'
  ELSE 'TRIPLES' END AS route, CAST(count(*) AS BIGINT) AS n
FROM w GROUP BY 1, 2
"""

STREAM_EXTRACTION_DEDUP_SQL = (
    "SELECT DISTINCT doc_id, sent_id, subject, predicate, object, confidence, extracted_at FROM extractions"
)

STREAM_SUBJECT_FIRST_SEEN_SQL = (
    "SELECT subject, min(extracted_at) AS first_at, CAST(count(*) AS BIGINT) AS n FROM extractions GROUP BY subject"
)

STREAM_GROUP_ACTIVITY_SQL = r"""
SELECT CAST(added_at AS DATE) AS day, lower(split_part(path, '/', -2)) AS label, CAST(count(*) AS BIGINT) AS messages,
  CAST(sum(coalesce(len(list_filter(regexp_split_to_array(body, '[ \t\r\n]+'), lambda x: x <> '')), 0)) AS BIGINT) AS words
FROM corpus GROUP BY 1, 2
"""

STREAM_CONCEPT_EDGES_SQL = """
WITH v AS (SELECT resp_id, CAST(body AS JSON) -> 'edges' AS es FROM concept_responses WHERE body IS NOT NULL AND json_valid(body)),
x AS (SELECT resp_id, i, es -> CAST(i AS INTEGER) AS e FROM v, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(es), 0) AS BIGINT))) AS i))
SELECT resp_id, CAST(i AS INTEGER) AS idx, e ->> 'start' AS start, e ->> 'rel' AS rel, e ->> 'end' AS "end",
       CAST(e ->> 'weight' AS DOUBLE) AS weight FROM x
"""

STREAM_QUESTION_ANSWERING_SQL = f"""
WITH s AS ({STORED_ANSWERS_SQL}), g AS ({KG_WHO_ANSWERS_SQL})
SELECT DISTINCT q_id, 'stored' AS source, answer FROM s
UNION ALL SELECT DISTINCT q_id, 'graph', subject FROM g WHERE q_id NOT IN (SELECT q_id FROM s)
"""
