"""Find credentials in texts: known formats, and strings that look random.

Known formats are regular expressions. Other secrets are long tokens whose
characters pass a battery of randomness tests for their encoding: uniform use
of the alphabet (chi-squared), runs above and below its middle, and serial
correlation. Short tokens pass such tests by luck more often, so the share of
false discoveries is estimated, and held down, for each length by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.rows import column, packed, unpacked

#: kind, pattern, group whose length counts, least length.
FORMATS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: A key can be part of a token, as in a URL path: a run of one encoding that
#: neither starts nor ends with a plain word, or all that stands between separators.
PARTS = (
    *[
        rf"(?<![A-Za-z0-9])(?![A-Z]?[a-z]{{3,}}(?![A-Za-z0-9]))[A-Za-z0-9{s}]{{20,}}(?![A-Za-z0-9])(?<![+/_-][A-Z]?[a-z]{{3,40}})"
        for s in ("+/", "_-")
    ],
    r"[A-Za-z0-9]{20,}",
)
#: Encodings from narrow to wide; a token takes the first that holds all its characters.
ENCODINGS = (
    ("[0-9a-f]+", "0123456789abcdef"),
    ("[0-9A-F]+", "0123456789ABCDEF"),
    ("[A-Z2-7]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("[A-Za-z0-9+/]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("[A-Za-z0-9_-]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
#: Levels at which a token may be accepted, from lenient to strict.
LEVELS = (0.001, 0.01, 0.05, 0.1, 0.2, 0.5)

_SPANS = "array<struct<kind:string,start:int,end:int,found:string>>"


def _bind(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def _running(values: Column, join) -> Column:
    """``join`` over each value and all before it, as an array of the same size.

    Each step joins values twice as far apart, so a long array costs its
    length times a logarithm, and none grows one value at a time.
    """

    def step(done: Column, k: Column) -> Column:
        apart = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(done, lambda x, i: F.when(i < apart, x).otherwise(join(F.get(done, i - apart), x)))

    def whole(v: Column) -> Column:
        steps = F.ceil(F.log2(F.size(v).cast("double"))).cast("int")
        return F.when(F.size(v) < 2, v).otherwise(F.aggregate(F.sequence(F.lit(0), steps - 1), v, step))

    return _bind(values, whole)


def pattern_spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as (kind, start, end, found), in code points.

    Matches whose ``group`` is shorter than ``least`` are left out after
    matching, so they still use up their characters.
    """

    def spans(found: Column) -> Column:
        judged = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        steps = F.zip_with(F.split(text, pattern), found, lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0)))
        placed = F.transform(
            F.arrays_zip(found.alias("found"), judged.alias("judged"), _running(steps, lambda before, x: before + x).alias("end")),
            lambda m: F.struct(
                F.lit(kind).alias("kind"),
                (m["end"] - F.length(m["found"])).alias("start"),
                m["end"].alias("end"),
                m["found"].alias("found"),
                F.length(m["judged"]).alias("size"),
            ),
        )
        # After the last match only a gap is left, which has no size.
        return F.transform(F.filter(placed, lambda m: m["size"] >= least), lambda m: m.dropFields("size"))

    matches = _bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)
    return F.when(text.rlike(pattern), matches.cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def _distinct(spans: Column) -> Column:
    """The spans in order, each once."""
    return _bind(F.array_sort(spans), lambda s: F.filter(s, lambda x, i: (i == 0) | (x != F.get(s, i - 1))))


def _with_parts(token: Column) -> Column:
    """The span of a token and those of its parts that can be keys by themselves."""
    parts = F.transform(
        F.concat(*[pattern_spans(token["found"], "random", p) for p in PARTS]),
        lambda s: s.withField("start", s["start"] + token["start"]).withField("end", s["end"] + token["start"]),
    )
    return F.when(token["found"].rlike("[+/_-]"), _distinct(F.concat(F.array(token), parts))).otherwise(F.array(token))


def _without_overlaps(spans: Column) -> Column:
    """All spans of known formats, and the longest random ones that touch no other, in order.

    Spans are first parted wherever no span crosses, so each is compared only
    with the few around it.
    """
    kinds = [f[0] for f in FORMATS]
    rank = F.create_map(*[F.lit(x) for i, k in enumerate([*kinds, "random"]) for x in (k, i)])

    def chosen(near: Column) -> Column:
        def add(kept: Column, x: Column) -> Column:
            taken = F.exists(kept, lambda k: (k["start"] < x["item"]["end"]) & (x["item"]["start"] < k["end"]))
            return F.when(taken, kept).otherwise(F.concat(kept, F.array(x["item"])))

        known = F.filter(near, lambda x: x["rank"] < len(kinds))
        others = F.filter(near, lambda x: x["rank"] == len(kinds))
        longest = F.array_sort(F.transform(others, lambda x: F.struct((x["start"] - x["end"]).alias("order"), x.alias("item"))))
        return F.when(F.size(near) == 1, near).otherwise(F.aggregate(longest, known, add))

    def parted(items: Column, reach: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(0), F.size(items) - 1), lambda i: (i == 0) | (F.get(items, i)["start"] >= F.get(reach, i - 1)))
        return _bind(
            firsts,
            lambda f: F.transform(
                f, lambda first, j: F.transform(F.sequence(first, F.coalesce(F.get(f, j + 1), F.size(items)) - 1), lambda i: F.get(items, i))
            ),
        )

    def resolved(items: Column) -> Column:
        groups = _bind(_running(F.transform(items, lambda x: x["end"]), F.greatest), lambda reach: parted(items, reach))
        return F.transform(F.array_sort(F.flatten(F.transform(groups, chosen))), lambda x: x["span"])

    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.element_at(rank, s["kind"]).alias("rank"), s["end"], s.alias("span")))
    return _bind(F.array_sort(keyed), lambda items: F.when(F.size(items) == 0, F.array().cast(_SPANS)).otherwise(resolved(items)))


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic form, error below 0.0002)."""
    return _bind(z, lambda x: 1.0 / (1.0 + F.exp(F.least(1.5976 * x + 0.070565992 * x * x * x, F.lit(700.0)))))


def randomness(token: Column) -> Column:
    """Chance, from 0 to 1, of a uniformly random token looking less random than this one.

    Three tests on the places of the characters in the alphabet of the
    token's encoding; their smallest chance counts threefold (Bonferroni).
    """
    alphabet = F.coalesce(*[F.when(token.rlike(f"^{p}$"), F.lit(a)) for p, a in ENCODINGS])

    def judged(symbols: Column, codes: Column, k: Column) -> Column:
        n = F.size(codes).cast("double")
        expected = n / k
        squares = F.aggregate(
            F.split(symbols, ""),
            F.lit(0.0),
            lambda total, symbol: total + F.pow(n - F.length(F.replace(token, symbol, F.lit(""))) - expected, 2),
        )
        df = k - 1
        spread = 2.0 / (9.0 * df)
        uniform = _tail((F.pow(squares / expected / df, 1.0 / 3) - (1 - spread)) / F.sqrt(spread))
        pairs = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, 2, F.size(codes) - 1).alias("b"))
        middle = (k + 1) / 2
        changes = F.size(F.filter(pairs, lambda p: (p["a"] < middle) != (p["b"] < middle)))
        runs = 2 * _tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
        product = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
        serial = 2 * _tail(F.abs(product / ((k * k - 1) / 12)) / F.sqrt(n - 1))
        return F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))

    return _bind(
        alphabet,
        lambda a: _bind(F.transform(F.split(token, ""), lambda c: F.instr(a, c)), lambda codes: judged(a, codes, F.length(a).cast("double"))),
    )


def length_band(token: Column) -> Column:
    """Tokens of similar length and the same kind of alphabet, judged together."""
    wide = F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 0).otherwise(100)
    return (F.least(F.floor(2 * F.log2(F.length(token).cast("double"))), F.lit(40)) + wide).cast("int")


def _levels(tokens: DataFrame, false_share: float) -> dict[int, float]:
    """The most lenient level of each length band that keeps false discoveries rare.

    Random tokens spread evenly from 0 to 1, others pile up near 0. So twice
    the tokens above one half estimates the random ones; what else lies above
    a level is a false discovery. There are at most 82 bands, whatever the
    number of tokens.
    """
    above = [F.count_if(F.col("chance") >= level).alias(f"n{i}") for i, level in enumerate(LEVELS)]
    chosen = {}
    for row in tokens.groupBy("band").agg(*above).collect():
        counts = list(row)[1:]
        for level, accepted in zip(LEVELS, counts):
            if accepted and accepted - 2 * counts[-1] * (1 - level) <= false_share * accepted:
                chosen[row["band"]] = level
                break
    return chosen


def find_secrets(docs: DataFrame, text: str = "text", false_share: float = 0.1) -> DataFrame:
    """Add ``secrets``: every span that holds a credential, in order of its start.

    Each is (kind, start, end, found) with positions in code points, the end
    excluded. Kinds are those of FORMATS, then ``random`` for tokens, or parts
    of tokens, that pass the randomness tests and touch no other span; of
    those that overlap, the longest counts. NULL and empty texts have none. The rows of ``docs`` are returned as they are, repeated ones too;
    an input column named ``secrets`` is replaced.
    """
    source = packed(docs, text=F.coalesce(column(text), F.lit("")))
    body = F.col("text")
    known = F.concat(*[pattern_spans(body, *f) for f in FORMATS])
    tokens = F.flatten(F.transform(pattern_spans(body, "random", TOKEN), _with_parts))
    judged = F.transform(
        tokens,
        lambda t: F.struct(t.alias("span"), randomness(t["found"]).alias("chance"), length_band(t["found"]).alias("band")),
    )
    levels = _levels(source.select(F.inline(judged)), false_share)
    if levels:
        by_band = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair])
        passed = F.filter(judged, lambda t: t["chance"] >= F.coalesce(F.element_at(by_band, t["band"]), F.lit(2.0)))
    else:
        passed = F.filter(judged, lambda t: F.lit(False))
    spans = _without_overlaps(F.concat(known, F.transform(passed, lambda t: t["span"])))
    return unpacked(source, docs.columns, secrets=spans)
