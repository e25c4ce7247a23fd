"""Keep or reject documents by ordered rules learned from labelled ones.

Rules are conjunctions of thresholds on simple text statistics. They are found by sequential
covering: a rule is grown one threshold at a time on the rejected documents that no earlier rule
covers, pruned on labels that were set aside, and put at the end of the list. The list is an ordinary
conditional expression, so it can be read, stored and run anywhere in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

#: Shares and means that rules may use, besides ``n_words``.
MEASURES = {
    "n_words": "double(n_words)",
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_words",
    "capitals": "n_capitals / word_chars",
    "distinct_words": "n_distinct / n_words",
}
_SPACE = "[ \\t-\\r]+"
_WINDOW = 5

Literal = tuple[str, bool, float]  # measure, whether above the threshold, threshold


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words in windows of ``_WINDOW`` words that occur at least twice in the list."""

    def covered(starts: Column) -> Column:
        # each window covers its words up to the start of the next one
        steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(b - a, F.lit(_WINDOW)))
        return F.aggregate(F.transform(steps, lambda n: F.coalesce(n, F.lit(_WINDOW))), F.lit(0), lambda s, n: s + n)

    def repeated(windows: Column) -> Column:
        following = F.slice(windows, 2, F.size(windows))
        twice = F.zip_with(
            windows,
            following,
            lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")),
        )
        return _let(F.sort_array(F.array_distinct(F.flatten(twice))), covered)

    def marked(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda hash_, at: F.struct(hash_.alias("hash"), at.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(F.sort_array(placed), repeated))

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW)
    hashes = F.transform(starts, lambda at: F.xxhash64(*(words[at + i] for i in range(_WINDOW))))
    return F.when(F.size(words) < _WINDOW, 0).otherwise(_let(hashes, marked))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of each document's text; a null text counts as empty. See ``apply_quality_rules``."""
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def without(characters: str) -> Column:
        return F.char_length(F.translate(text, characters, ""))

    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        _let(F.array_remove(F.split(text, _SPACE), ""), counts).alias("counts"),
        without(" \t\n\x0b\x0c\r").cast("long").alias("word_chars"),
        (F.char_length(text) - without("#*$%&|<>")).cast("long").alias("n_symbols"),
        (F.char_length(text) - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long").alias("n_capitals"),
        _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "counts.*", "word_chars", "n_symbols", "n_capitals", "n_dup_lines")


def _condition(rule: Sequence[Literal]) -> Column:
    return reduce(and_, ((F.col(name) > at) if above else (F.col(name) <= at) for name, above, at in rule), F.lit(True))


def _best_literal(rows: DataFrame, cuts: dict[str, list[float]], least: int) -> tuple[Literal, float] | None:
    """The threshold that leaves the purest set of at least ``least`` rejected documents, by one aggregate."""
    measures = F.array(*(F.struct(F.lit(name).alias("name"), F.col(name).alias("value"),
                                  F.array(*map(F.lit, at)).alias("cuts")) for name, at in cuts.items()))
    binned = rows.select("bad", F.explode(measures).alias("m")).select(
        "bad", "m.name", F.size(F.filter("m.cuts", lambda at: F.col("m.value") > at)).alias("bin")
    )
    counts = {(row["name"], row["bin"]): (row["bad"], row["good"]) for row in binned.groupBy("name", "bin").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()}
    best = None
    for name, at in cuts.items():
        for place, cut in enumerate(at):
            for above in (True, False):
                bins = range(place + 1, len(at) + 1) if above else range(place + 1)
                bad, good = (sum(counts.get((name, i), (0, 0))[side] for i in bins) for side in (0, 1))
                if bad >= least:
                    score = (round(bad / (bad + good), 3), bad)
                    if best is None or score > best[0]:
                        best = score, (name, above, cut)
    return best and (best[1], best[0][0])


def learn_rules(
    labelled: DataFrame, precision: float = 0.95, least: int = 5, most_rules: int = 8, most_literals: int = 3
) -> list[list[Literal]]:
    """Rules that reject documents, in order, from rows with all ``MEASURES`` and a boolean ``bad``.

    A rule is kept if at least ``precision`` of the documents it covers are bad, both where it was
    grown and on the quarter of the rows set aside, and it covers at least ``least`` bad ones. No
    labels, or none of one kind, give no rules. Every step is one small aggregate over all labels.
    """
    cut_points = labelled.where("bad").agg(
        *(F.percentile_approx(name, [i / 16 for i in range(17)]).alias(name) for name in MEASURES)
    ).first()
    other_points = labelled.where("not bad").agg(
        *(F.percentile_approx(name, [0.0, 0.001, 0.01, 0.05, 0.5, 0.95, 0.99, 0.999, 1.0]).alias(name) for name in MEASURES)
    ).first()
    if cut_points["n_words"] is None or other_points["n_words"] is None:
        return []
    cuts = {name: sorted({*cut_points[name], *other_points[name]}) for name in MEASURES}
    rules: list[list[Literal]] = []
    left = labelled
    while len(rules) < most_rules:
        rule: list[Literal] = []
        grown, tested = left.where("not aside"), left.where("aside")
        while len(rule) < most_literals:
            found = _best_literal(grown.where(_condition(rule)), cuts, least)
            if not found or found[0] in rule:
                break
            rule.append(found[0])
            if found[1] >= 0.999:
                break
        if not rule:
            break
        # prune: the shortest beginning of the rule that does as well on the rows set aside
        sizes = range(1, len(rule) + 1)
        seen = tested.agg(*(F.count_if(_condition(rule[:n]) & (F.col("bad") == bad)).alias(f"{kind}{n}")
                            for n in sizes for kind, bad in (("bad", True), ("good", False)))).first()
        purity = {n: seen[f"bad{n}"] / max(1, seen[f"bad{n}"] + seen[f"good{n}"]) for n in sizes}
        size = max(sizes, key=lambda n: (round(purity[n], 2), -n))
        if purity[size] < precision:
            break
        rules.append(rule[:size])
        left = left.where(~_condition(rules[-1]))
    return rules


def rejected(rules: Sequence[Sequence[Literal]]) -> Column:
    """The decision list as one conditional expression: true where the first rule that applies rejects."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(_condition(rule), True)
    return verdict.otherwise(False)


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of each document and whether it is worth keeping.

    Returns ``doc_id, n_words`` (runs of anything but white space), ``word_chars`` (characters in them),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in five-word windows that occur twice or more, the first included),
    ``base_failed`` (under 10 words, or over a fifth of them repeated) and ``kept``: not failed, and not
    rejected by the rules learned from ``labels`` (``doc_id, quality``: 0 for documents to reject).

    A null or empty text has no words and fails. Labels without a document, or null, are ignored; no
    labels mean no rules. Repeated rows are returned alike. Other columns are ignored.
    """
    measured = stored(text_statistics(docs), "text-statistics")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measures = {name: F.coalesce(F.expr(f"try_divide({rule.replace(' / ', ', ')})" if " / " in rule else rule), F.lit(0.0))
                for name, rule in MEASURES.items()}
    counts = measured.columns[1:]
    judged = measured.select(
        "doc_id", F.struct(*counts).alias("counts"), base_failed.alias("base_failed"),
        *(value.cast("double").alias(name) for name, value in measures.items()),
    )
    quality = labels.where("quality is not null").select(
        labels["doc_id"].cast("long").alias("doc_id"), (F.col("quality") == 0).alias("bad"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("aside"),
    )
    labelled = stored(
        judged.where("not base_failed").join(quality, "doc_id").select("bad", "aside", *MEASURES), "labelled-statistics"
    )
    return judged.select(
        "doc_id", "counts.*", "base_failed", (~F.col("base_failed") & ~rejected(learn_rules(labelled))).alias("kept")
    )
