"""Group spelling variants: words that one inserted, deleted or replaced letter tells apart.

All words are walked through a trie of all words, kept as a distributed table of
nodes. States (word, position, node) that have made their one edit move one
level per round, joined with the nodes. One edit leaves either the first or the
second half of a word as it is, so every word is walked forwards and backwards,
each time with edits in its second half only: there, few letters can follow and
few states arise. A branch with one word left is compared at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.line_dedup import fold_ascii
from larder.llm.rows import column
from larder.sources.storage import run_folder, shared_root

#: Stands after the last letter of each word, and sorts before all letters.
END = "\x00"


def letter_runs(docs: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = 7) -> DataFrame:
    """``id`` and ``run`` for each run of ``min_chars`` letters or more, A-Z as a-z.

    Letters are A-Z, a-z and U+00C0 to U+00FF. NULL texts have none.
    """
    pattern = f"[a-z\\u00C0-\\u00FF]{{{min_chars},}}"
    runs = F.regexp_extract_all(fold_ascii(column(text)), F.lit(pattern), F.lit(0))
    return docs.select(column(id).alias("id"), F.explode(runs).alias("run"))


def _letter(path: Column | str, at: Column) -> Column:
    return F.substring(path, at + 1, F.lit(1))


def _rest(at: Column) -> Column:
    return F.substring("path", at + 1, F.length("path"))


def _moved(states: DataFrame) -> DataFrame:
    """States at the end of an edge: those alone on their branch must match its word's hash.

    ``rest`` is what is left of the walked word, ``below`` the rest of the only
    word under the edge; both are hashes.
    """
    return states.filter("edge.only is null or edge.below = rest").select("word", "back", "at", F.col("edge.child").alias("node"), F.col("edge.only").alias("other"))


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of the distinct ``word`` values that are exactly one edit apart, each pair once.

    Words are carried as hashes, so very long ones cost no more than others;
    every pair is confirmed on its letters at the end.
    """
    spark = words.sparkSession
    folder = run_folder(spark, "spelling")
    half = F.floor(F.length("word") / 2).cast("int")
    ways = words.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"))
    walks = ways.select(
        F.xxhash64("word").alias("word"),
        "back",
        F.concat(F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")), F.lit(END)).alias("path"),
        F.when(F.col("back"), F.length("word") - half).otherwise(half).alias("from"),
    )
    at = F.col("at")
    steps = walks.select("*", F.explode(F.sequence("from", F.length("path") - 1)).alias("at")).select(
        F.xxhash64("back", F.substring("path", F.lit(1), at)).alias("node"),
        F.xxhash64("back", F.substring("path", F.lit(1), at + 1)).alias("child"),
        "word",
        "back",
        "at",
        _letter("path", at).alias("letter"),
        _letter("path", at + 1).alias("next"),
        F.xxhash64(_rest(at + 1)).alias("below"),
        F.xxhash64(_rest(at + 2)).alias("after"),
    )
    only = F.when(F.min("word") == F.max("word"), F.min("word"))
    edges = steps.groupBy("node", "letter").agg(F.min("child").alias("child"), only.alias("only"), F.min("below").alias("below"))
    nodes = edges.groupBy("node").agg(F.collect_list(F.struct("letter", "child", "only", "below")).alias("edges"))
    nodes.filter("size(edges) > 1 or edges[0].only is null").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    # The longer word loses a letter, or the smaller letter is replaced: so each pair comes up from one side.
    edge = F.col("edge.letter")
    lost = F.when((edge == F.col("next")) & (edge != F.col("letter")), F.struct((at + 2).alias("at"), F.col("after").alias("rest")))
    replaced = F.when((edge > F.col("letter")) & (F.col("letter") != END), F.struct((at + 1).alias("at"), F.col("below").alias("rest")))
    first = (
        steps.join(nodes, "node")
        .select("word", "back", "at", "letter", "next", "below", "after", F.explode("edges").alias("edge"))
        .select("word", "back", "edge", F.explode(F.array_compact(F.array(lost, replaced))).alias("edit"))
        .select("word", "back", "edge", "edit.*")
    )
    _moved(first).write.parquet(f"{folder}/states/round=0")
    paths = walks.select("word", "back", "path")
    level = 0
    while True:
        waiting = spark.read.parquet(f"{folder}/states/round={level}").filter("other is null")
        if waiting.isEmpty():
            break
        level += 1
        here = F.filter("edges", lambda e: e["letter"] == _letter("path", at))
        walked = waiting.join(paths, ["word", "back"]).join(nodes, "node").select("word", "back", "at", "path", F.explode(here).alias("edge"))
        moved = walked.select("word", "back", "edge", (at + 1).alias("at"), F.xxhash64(_rest(at + 1)).alias("rest"))
        _moved(moved).write.parquet(f"{folder}/states/round={level}")

    found = spark.read.parquet(f"{folder}/states").filter("other is not null").select("word", "other").distinct()
    named = words.select(F.xxhash64("word").alias("key"), "word")
    pairs = found.join(named.select(F.col("key").alias("word"), F.col("word").alias("a")), "word").join(named.select(F.col("key").alias("other"), F.col("word").alias("b")), "other")
    return pairs.filter(F.levenshtein("a", "b", 1) == 1).select("a", "b")


def spelling_variants(occurrences: DataFrame, word: str = "word", min_chars: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The likely standard form of every word, judged by how often near words occur.

    ``occurrences`` has one row each time a word occurs. Words of ``min_chars``
    letters and ``min_count`` occurrences or more are compared. A word's
    ``form`` is the most frequent word one edit away (ties: the smallest), if it
    occurs at least ``ratio`` times as often; ``root`` is where following the
    forms ends, the word itself if it has none. Also returned: ``n``, ``n_near``
    (words one edit away) and ``form_n``. NULL words count for nothing.
    """
    spark = occurrences.sparkSession
    folder = run_folder(spark, "variants")
    counted = occurrences.select(column(word).alias("word")).filter(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted.filter(F.col("n") >= min_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    pairs = one_edit_pairs(words.select("word"))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p")).select("p.*")
    near = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # Of equally frequent words the smallest wins, so the minimum of the negated count decides.
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    judged.write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    roots = _roots(judged.filter("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``root`` to its end by doubling the steps; forms get ever more frequent, so none runs in a circle."""
    shared_root(forms.sparkSession)
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        forms = ahead.select("word", "root")
        if ahead.filter("moved").isEmpty():
            return forms
