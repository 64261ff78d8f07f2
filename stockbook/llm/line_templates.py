"""Drop lines whose template recurs across documents, such as notices, menus and log lines.

A tree of fixed depth sorts the lines: by number of tokens, then by their
first tokens.  Digits never tell lines apart.  A leaf holds any number of
templates.  A line is tried with each single token as a variable field, and
with its rarest tokens as fields together; lines that are equal in all other
positions share that template.  Edited copies, which differ here and there,
share the tokens that most lines of their leaf, or of a part of it, have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockbook.llm.shared import stored

LEADING_TOKENS = 3
#: Parts of a leaf that each line is in, by the least hash of its tokens, so similar lines mostly meet.
PARTS = 3


def drop_recurring_lines(
    docs: DataFrame, min_docs: int = 3, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text", min_copies: int = 2
) -> DataFrame:
    """Drop every line that has a template of `min_docs` documents or more, except in the first of them.

    A line that is equal apart from digits recurs from `min_copies` documents on.
    Lines end at a line feed and are split at spaces.  The lines of a template
    have the same tokens at the share `similarity` of all positions; from
    three tokens on, one position may differ in any case.  The first tokens
    (three, or two of three) are never fields.  Several fields are found
    together if their words are rarer in the leaf than the fixed ones.
    Returns one row per input row: doc_id, n_lines, n_dropped, kept_text and
    dropped (line numbers from 0).

    Lines of one or two tokens have no field; empty lines always stay.  Null
    texts have no lines.
    Rows that share an id count as one document; rows without an id keep all
    lines and count for none.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    known = rows.where("doc_id is not null")
    uses = stored(_lines(known).select("doc_id", "leaf", "content").distinct())

    # A leaf of one document cannot recur.
    spread = uses.groupBy("leaf").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min("content").alias("a"), F.max("content").alias("b"))
    uses = stored(uses.join(spread.where("low < high").select("leaf", (F.col("a") != F.col("b")).alias("varied")), "leaf"))
    contents = stored(uses.groupBy("content", "varied").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")))

    same = contents.where(F.col("n") >= min_copies).select("content", F.col("doc_id").alias("first"))
    alike = _first_with_fields(stored(_templates(known, contents.where("varied"), similarity)), uses, min_docs)
    first = same.union(alike).groupBy("content").agg(F.min("first").alias("first"))
    gone = uses.join(first, "content").where("doc_id > first").select("doc_id", "content")
    return _kept(rows, gone)


def _templates(docs: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """Every content with the templates it may share with others: hashes of its leaf and its fixed tokens."""
    # One document of each content shows its tokens.
    held = _lines(docs).join(contents.drop("varied"), ["doc_id", "content"]).dropDuplicates(["doc_id", "content"])
    tokens = F.transform(F.split("line", " "), lambda token, place: F.xxhash64(place, token))
    held = held.select("doc_id", "leaf", "content", "n", "leading", tokens.alias("tokens"))
    size = F.size("tokens")
    fields = F.greatest(F.lit(1), F.floor(F.round(size * (1 - similarity), 6))).cast("int")
    free = F.slice("tokens", F.col("leading") + 1, size)
    held = held.select("doc_id", "leaf", "content", "n", fields.alias("fields"), _together("tokens").alias("whole"), free.alias("free"))
    # The lines of a leaf lie together, so that their tokens are mostly counted before they are shuffled.
    held = stored(held.repartitionByRange("leaf", "content"))

    several = held.where("fields > 1").select("leaf", "content", "n", F.explode("free").alias("token"))
    common = several.groupBy("leaf", "token").agg(F.sum("n").alias("uses"))
    ranked = several.drop("n").join(common, ["leaf", "token"]).groupBy("content").agg(F.array_sort(F.collect_list(F.struct("uses", "token"))).alias("ranked"))
    ranked = ranked.join(held.drop("free"), "content")
    least = F.get("ranked", F.col("fields"))["uses"]
    rare = F.filter(F.slice("ranked", F.lit(1), F.col("fields")), lambda t: F.coalesce(t["uses"] < least, F.lit(True)))
    fixed = F.aggregate(rare, F.col("whole"), lambda a, t: a.bitwiseXOR(t["token"]))
    ranked = ranked.select("doc_id", "content", "n", F.xxhash64("leaf", fixed).alias("template"))
    return _single_fields(held).union(ranked).union(_near_majority(held))


def _single_fields(held: DataFrame) -> DataFrame:
    """Templates with one field, from lines that are equal outside the stretch of tokens that holds it."""
    step = F.ceil(F.sqrt(F.size("free"))).cast("int")
    stretches = F.transform(F.sequence(F.lit(1), F.size("free"), step), lambda at: F.slice("free", at, step))
    cut = held.where(F.size("free") > 0).select("doc_id", "leaf", "content", "n", "whole", F.posexplode(stretches).alias("at", "stretch"))
    cut = cut.withColumn("around", F.xxhash64("leaf", "at", F.col("whole").bitwiseXOR(_together("stretch"))))
    shared = cut.groupBy("around").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high")
    tokens = cut.join(shared, "around", "left_semi").withColumn("token", F.explode("stretch"))
    return tokens.select("doc_id", "content", "n", F.xxhash64("leaf", F.col("whole").bitwiseXOR(F.col("token"))).alias("template"))


def _together(tokens: str) -> Column:
    return F.aggregate(tokens, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _near_majority(held: DataFrame) -> DataFrame:
    """Contents that differ in few positions from the tokens most contents of their leaf or a part of it have."""
    parts = [F.xxhash64("leaf", F.lit(i), F.array_min(F.transform("free", lambda t, i=i: F.xxhash64(t, F.lit(i))))) for i in range(PARTS)]
    placed = held.withColumn("part", F.explode(F.array_distinct(F.array("leaf", *parts)))).drop("whole")
    sizes = placed.groupBy("leaf", "part").agg(F.sum("n").alias("all"), F.count("*").alias("contents")).where("contents > 1")
    # A part with all contents of its leaf would only say the same again.
    leaves = sizes.where("part = leaf").select("leaf", F.col("contents").alias("in_leaf"))
    sizes = stored(sizes.join(leaves, "leaf").where("part = leaf or contents < in_leaf").select("part", "all"))
    tokens = placed.select("part", "n", F.explode("free").alias("token")).groupBy("part", "token").agg(F.sum("n").alias("uses")).where("uses > 1")
    most = tokens.join(sizes, "part").where("2 * uses > all").groupBy("part").agg(F.collect_list("token").alias("most"))
    near = placed.join(most, "part").where(F.size("free") - F.size(F.array_intersect("free", "most")) <= F.col("fields"))
    return near.select("doc_id", "content", "n", F.xxhash64("part", F.lit("most")))


def _first_with_fields(templates: DataFrame, uses: DataFrame, min_docs: int) -> DataFrame:
    """The first document with a recurring template of each content, for templates of several contents."""
    found = templates.groupBy("template").agg(F.min("doc_id").alias("first"), F.max("n").alias("most"), F.count("*").alias("contents"))
    members = stored(templates.select("content", "template").join(found.where("contents > 1").drop("contents"), "template"))
    # A content of enough documents settles its templates; only the others' documents are counted.
    counted = members.where(F.col("most") < min_docs).join(uses.select("content", "doc_id"), "content").select("template", "doc_id").distinct()
    enough = counted.groupBy("template").agg(F.count("*").alias("docs")).where(F.col("docs") >= min_docs).select("template")
    settled = members.where(F.col("most") >= min_docs).select("content", "first")
    return settled.union(members.join(enough, "template", "left_semi").select("content", "first"))


def _lines(docs: DataFrame) -> DataFrame:
    """The lines that can recur, with their leaf in the tree and a hash of their content."""
    lines = docs.select("doc_id", F.explode(F.split(F.regexp_replace("text", "[0-9]+", "0"), "\n")).alias("line")).withColumn("line", F.trim("line"))
    spaces = F.length("line") - F.length(F.replace(F.col("line"), F.lit(" "), F.lit("")))
    # The last of three tokens may be a field, so it does not lead; shorter lines lead in full.
    lines = lines.withColumn("spaces", spaces).where("line <> ''")
    lines = lines.withColumn("leading", F.when(F.col("spaces") < 2, F.col("spaces") + 1).otherwise(F.least("spaces", F.lit(LEADING_TOKENS))))
    leaf = F.xxhash64("spaces", F.call_function("substring_index", F.col("line"), F.lit(" "), F.col("leading")))
    return lines.withColumns({"leaf": leaf, "content": F.xxhash64("line")})


def _kept(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Drop the lines with the contents `gone` (doc_id, content) from each document."""
    # Rows that share an id are told apart by their text.
    docs = docs.withColumn("copy", F.xxhash64("text"))
    places = docs.where("doc_id is not null").select("doc_id", "copy", F.posexplode(F.split(F.regexp_replace("text", "[0-9]+", "0"), "\n")).alias("place", "line"))
    places = places.select("doc_id", "copy", "place", F.xxhash64(F.trim("line")).alias("content")).join(gone, ["doc_id", "content"], "left_semi")
    dropped = places.groupBy("doc_id", "copy").agg(F.array_sort(F.collect_set("place")).alias("dropped"))

    lines = F.coalesce(F.split("text", "\n"), F.array().cast("array<string>"))
    split = docs.join(dropped, ["doc_id", "copy"], "left").withColumns({"lines": lines, "dropped": F.coalesce("dropped", F.array().cast("array<int>"))})
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = F.when(F.size("dropped") == 0, F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n"))
    return split.select("doc_id", F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"), kept.alias("kept_text"), "dropped")
