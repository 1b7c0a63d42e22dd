"""Quality rules kept as a ledger: every rule is evaluated once, its failure stored as one bit.

The ledger has a row per document with its measurements and ``failures``, a bitmask over
``rules()``.  A policy is a named, versioned set of rules; applying one, or asking what each of
its rules alone removes, reads only the mask, so changing a policy never reads texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
NOT_SYMBOL = r"[^#*$%&|<>]+"
WINDOW = 8

POLICIES: dict[str, tuple[str, ...]] = {
    "base-v1": ("few_words", "repeated_windows"),
    "prose-v1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "odd_word_length"),
}


def rules() -> dict[str, Column]:
    """Condition under which each rule fails, over the measurement columns.

    A rule's bit is its place here: append new rules, never reorder.
    """
    n = F.col("n_words")
    return {
        "few_words": n < 20,
        "repeated_windows": 100 * F.col("n_repeat_words") > 30 * n,
        "many_symbols": 10 * F.col("n_symbols") > 3 * n,
        "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
        "odd_word_length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 25 * n),
    }


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements (all long) of each text; a null text measures 0 throughout.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_lines``, lines with a word; ``n_dup_lines``, such lines equal to an earlier one;
    ``n_repeat_words``, words inside 8-word windows that occur twice or more in the text.
    """
    own = docs.columns
    body = F.coalesce(F.col(text), F.lit(""))
    arrays = docs.withColumns(
        {
            "_words": F.regexp_extract_all(body, F.lit(WORD), F.lit(0)),
            "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)),
            "n_symbols": F.length(F.regexp_replace(body, NOT_SYMBOL, "")).cast("long"),
        }
    )
    counted = arrays.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.when(
                F.size("_words") > WINDOW,
                F.transform(
                    F.sequence(F.lit(1), F.size("_words") - WINDOW + 1),
                    lambda i: F.xxhash64(F.slice("_words", i, WINDOW)),
                ),
            ),
        }
    )
    # Only texts with a repeated window sort theirs: equal hashes are then neighbours.
    ordered = counted.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
            F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )

    def same(x: Column, j: Column) -> Column:
        return F.coalesce(F.get("_sorted", j)["h"] == x["h"], F.lit(False))

    repeated = ordered.withColumn(
        "_at",
        F.sort_array(
            F.transform(
                F.filter("_sorted", lambda x, j: same(x, j - 1) | same(x, j + 1)),
                lambda x: x["i"],
            )
        ),
    )
    fresh = F.transform(
        "_at", lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", j + 1) - x, F.lit(WINDOW)))
    )
    return repeated.withColumn(
        "n_repeat_words", F.coalesce(F.aggregate(fresh, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long")
    ).select(*own, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, the measurements and ``failures`` (long, one bit per rule) of every row of ``docs``.

    Repeated rows and null ids keep a row each; an empty table gives an empty ledger.
    """
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, fails in enumerate(rules().values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measured(docs.select("doc_id", F.col(text).alias("text")), "text").drop("text").withColumn("failures", mask)


def policy_mask(policy: str) -> int:
    """The bits of the rules of ``policy``."""
    names = list(rules())
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def fails(policy: str) -> Column:
    """Whether a ledger row breaks any rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and those that only it removes.

    One pass over the masks: equal masks are counted first, so the rest works on at most
    2**rules rows.
    """
    chosen = F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long"))
    masks = rows.groupBy(chosen.alias("mask")).agg(F.count(F.lit(1)).alias("n"))
    names = list(rules())
    each = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]])
    )
    spread = masks.select("mask", "n", each.alias("r")).select("mask", "n", "r.*")
    return spread.groupBy("rule").agg(
        F.sum(F.when(F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("mask") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
    )
