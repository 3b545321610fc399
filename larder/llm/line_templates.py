"""Drop lines that repeat across documents, even where single fields of them vary.

Lines are parsed like log messages, in a tree of fixed depth. Its levels are the number of
tokens and the leading tokens, with tokens that hold a digit read as a variable field. The
lines in one leaf are compared token by token: the token most of them have at a place is
constant there, any other is a field. Lines whose words after the leading tokens agree with
enough of these constants share the leaf's template, others keep their own text as template.
A line with more fields than words, such as a row of figures, says something only by its
fields. It stays out of the tree and is its own template, figures included. A template found
in enough documents is boilerplate. Only its first document keeps the line.

Everything here is built-in column functions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEADING_TOKENS = 3
#: Documents a template must occur in to count as recurring.
LEAST_DOCUMENTS = 3
#: Share of its words after the leading tokens that a line must have in common with its leaf's template.
LEAST_ALIKE = 0.7
FIELD = "<*>"
#: A token with a digit.
NUMBERED = r"(?<![^ ])[^ \d]*+\d[^ ]*+"
#: A token with a letter; fields have none.
WORD = r"(?<![^ ])[^ \p{L}]*+\p{L}[^ ]*+"


def line_templates(documents: DataFrame) -> DataFrame:
    """The template of every line that has a token: doc_id, place of the line from 0, template id."""
    lines = documents.select("doc_id", F.posexplode(F.split(F.col("text"), "\n")).alias("place", "line"))
    # Runs of white space that are one blank already need no change, and few lines hold a digit.
    blank = F.trim(F.regexp_replace("line", r"[\t\r\x0B\f][ \t\r\x0B\f]*| [ \t\r\x0B\f]+", " "))
    lines = lines.where(F.col("line").rlike(r"[^ \t\r\x0B\f]")).select("doc_id", "place", blank.alias("line"))
    masked = F.regexp_replace("line", NUMBERED, FIELD)
    worded = F.when(F.col("line").rlike(r"\d"), F.regexp_count(masked, F.lit(WORD)) >= F.regexp_count("line", F.lit(NUMBERED))).otherwise(True)
    lines = lines.select("doc_id", "place", "line", worded.alias("worded"))
    lines = lines.select("doc_id", "place", "worded", F.when(F.col("worded") & F.col("line").rlike(r"\d"), masked).otherwise(F.col("line")).alias("line"))
    tokens = F.split("line", " ")
    leaf = F.when(F.col("worded"), F.xxhash64(F.size(tokens), F.slice(tokens, 1, LEADING_TOKENS))).otherwise(F.xxhash64("line"))
    parsed = lines.select("doc_id", "place", leaf.alias("leaf"), F.xxhash64("line").alias("own"), "line")

    # A line text is compared once, and only in leaves that hold several texts.
    ranges = parsed.groupBy("leaf").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low < high").select("leaf")
    texts = parsed.join(ranges, "leaf").groupBy("leaf", "own").agg(F.first("line").alias("line")).select("leaf", "own", F.split("line", " ").alias("tokens")).checkpoint()
    common = (
        texts.select("leaf", F.posexplode("tokens").alias("at", "token")).groupBy("leaf", "at", "token").count()
        .groupBy("leaf", "at").agg(F.max(F.struct("count", "token")).alias("most"))
        .groupBy("leaf").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", F.col("most.token").alias("token")))), lambda x: x["token"]).alias("constants"))
    )
    compared = F.slice(F.zip_with("tokens", "constants", lambda x, y: F.when(x.rlike(WORD), x == y)), LEADING_TOKENS + 1, F.size("tokens"))
    words, alike = F.size(F.filter(compared, lambda same: same.isNotNull())), F.size(F.filter(compared, lambda same: same))
    varied = texts.join(common, "leaf").where((words > 0) & (alike >= LEAST_ALIKE * words)).select("own", F.col("leaf").alias("shared")).checkpoint()
    return parsed.drop("line").join(varied, "own", "left").select("doc_id", "place", F.coalesce("shared", "own").alias("template"))


def drop_recurring_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Remove lines whose template recurs in ``least_documents`` documents, except from the first of them.

    Takes doc_id, text and any further columns and returns them with the remaining text and
    n_lines_removed. Blank lines stay. Null texts stay null. The first document of a template
    is that with the smallest doc_id and keeps all its lines of it.
    """
    templates = line_templates(documents).checkpoint()
    recurring = (
        templates.select("template", "doc_id").distinct().groupBy("template").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
        .where(F.col("n") >= least_documents).select("template", "first").checkpoint()
    )
    removed = templates.join(recurring, "template").where("doc_id <> first").groupBy("doc_id").agg(F.collect_set("place").alias("removed_"))
    kept = F.expr("array_join(transform(array_except(sequence(0, size(lines_) - 1), removed_), i -> lines_[i]), '\n')")
    return (
        documents.drop("n_lines_removed").join(removed, "doc_id", "left").withColumn("lines_", F.split("text", "\n"))
        .withColumn("text", F.when(F.col("removed_").isNull(), F.col("text")).otherwise(kept))
        .withColumn("n_lines_removed", F.coalesce(F.size("removed_"), F.lit(0)).cast("long"))
        .select(*(c for c in documents.columns if c != "n_lines_removed"), "n_lines_removed")
    )
