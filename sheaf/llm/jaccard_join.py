"""Exact similarity join of documents by the Jaccard similarity of their word n-grams (PartEnum).

Two sets of similarity at least ``t`` and at most ``u`` elements differ in at most
``k = 2 * u * (1 - t) / (1 + t)`` elements.  The domain is cut into more than ``k`` groups of
elements, so some groups hold no difference; in small sets each group is cut in three parts
and may hold one, and the pairs of its parts are enumerated.  What a set has in such a part,
or pair of parts, is a signature, and two sets that similar always share one.  Sets sign for
their band of sizes, and near its upper end for the next band too.

Signatures of few elements, which many unrelated sets share, are left out as far as the number
of groups without a difference allows, so no link is lost by it.

Documents with equal sets form one class.  The classes that share a signature are a group, and
groups with members in common take the same center where they can.  Each class is compared with
its group's center.  Where some are not linked to it, all are compared with a second center as
well, the class most similar to the first: among edited copies that is the original or one
close to it, which links most of them.

Classes that these links leave in different components can still be similar, but only if what
sets each apart from the second center overlaps: such differences are short lists, so a join on
the first few of their elements finds the remaining pairs without forming all pairs of a group.
Copies with an edit in common meet there in large numbers.  They are first compared with one of
them that differs little from the center, and the join then leaves out those found linked.
Differences that many members have, as where the center itself was edited, come last in those
lists, and members that meet there must also have sketches of their differences close enough for
a link.  Every pair found is then checked on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.llm.components import components
from sheaf.llm.shared_tables import keyed_table, scratch_folder, stored, unused
from sheaf.llm.text_arrays import mixed, running, slices, stretch_hash, words

#: Band limits grow by this factor.
BAND = 1.4
#: Groups per possible difference; the surplus lets small signatures go.
SURPLUS = 1.2
#: Sets up to this size enumerate pairs of parts.
SMALL = 100
HIGH_BITS = np.uint64(48)
#: Members of a group that show which differences from its center are common.
SHOWN = 32
#: Signatures are grouped in so many rounds, each with its share, since all at once take more room than the texts.
ROUNDS = 3
#: Columns of 64 bits that sketch a whole difference.
SKETCH = [f"sketch_{i}" for i in range(8)]


def gram_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(elements, first element of each text): distinct hashes of ``size`` consecutive words, A-Z read as a-z.

    A text of fewer words has its whole sequence as one element; one without words has none.
    Elements are 48-bit hashes in ascending order.
    """
    w = words(column, lower=True)
    n = w.counts()
    sums = running(w.hash)
    per_text = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), per_text)
    start = w.first[:-1][text] + np.arange(len(text)) - (np.cumsum(per_text) - per_text)[text]
    grams = stretch_hash(sums, start, start + np.minimum(n, size)[text]) >> (np.uint64(64) - HIGH_BITS)
    out = []
    first = np.zeros(len(n) + 1, np.int64)
    for i, (a, b) in enumerate(zip(np.cumsum(per_text) - per_text, np.cumsum(per_text))):
        own = np.unique(grams[a:b])
        out.append(own)
        first[i + 1] = first[i] + len(own)
    return np.concatenate(out) if out else grams, first


def to_bytes(elements: np.ndarray) -> bytes:
    """The six low bytes of each element, all that a 48-bit hash has."""
    return elements.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def from_bytes(data: bytes) -> np.ndarray:
    """Elements written by ``to_bytes``."""
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.reshape(-1).view("<u8")


def set_keys(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit key of each whole set; 0 for an empty one."""
    total = np.append(np.uint64(0), np.cumsum(mixed(elements + np.uint64(1))))
    return np.where(np.diff(first) > 0, mixed(total[first[1:]] - total[first[:-1]]), np.uint64(0)).view(np.int64)


def signatures(elements: np.ndarray, first: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """(set number, signature) of every set in ``elements``."""
    size = np.diff(first)
    own_band = np.ceil(np.log(np.maximum(size, 1)) / np.log(BAND)).astype(np.int64)
    found = []
    for step in (0, 1):
        band = own_band + step
        chosen = size > 0
        if step:
            chosen &= size >= similarity * (np.floor(BAND**own_band) + 1)
        upper = np.floor(BAND**band)
        differences = np.floor(2 * upper * (1 - similarity) / (1 + similarity) + 1e-9).astype(np.int64)
        for parts, own in ((3, chosen & (upper <= SMALL)), (1, chosen & (upper > SMALL))):
            which = np.flatnonzero(own & (differences > 0))
            if len(which):
                found.append(_signed(elements, first, which, band, differences, parts))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _signed(
    elements: np.ndarray, first: np.ndarray, which: np.ndarray, band: np.ndarray, differences: np.ndarray, parts: int
) -> tuple[np.ndarray, np.ndarray]:
    allowed = (parts > 1) + 1  # a group with fewer differences than this is sure to agree in a subset
    most = differences[which] // allowed
    groups = np.floor(SURPLUS * most).astype(np.int64) + 1
    size = (first[which + 1] - first[which]).astype(np.int64)
    owner = np.repeat(np.arange(len(which)), size)
    e = elements[np.arange(len(owner)) + (first[which] - (np.cumsum(size) - size))[owner]]
    spread = mixed(e ^ np.uint64(0xA5A5A5A5A5A5))
    base = np.cumsum(groups) - groups
    group = base[owner] + (spread % groups[owner].astype(np.uint64)).astype(np.int64)
    cell = group * parts + ((spread >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)
    n_groups = int(groups.sum())
    count = np.bincount(cell, minlength=n_groups * parts).reshape(n_groups, parts)
    value = mixed(e + np.uint64(7))
    low, high = (
        np.bincount(cell, (value >> np.uint64(s) & np.uint64(0xFFFFFFFF)).astype(np.float64), n_groups * parts).astype(np.uint64)
        for s in (0, 32)
    )
    content = mixed(low + (high << np.uint64(32))).reshape(n_groups, parts)
    subsets = [(0, 1), (0, 2), (1, 2)] if parts > 1 else [(0,)]
    counts = np.stack([count[:, list(s)].sum(axis=1) for s in subsets], axis=1)
    set_of = np.repeat(np.arange(len(which)), groups)
    # Leave out counts up to x while fewer groups hold such a count than are sure to agree.
    agreeing, least = groups - most, counts.min(axis=1)
    limit = np.full(len(which), -1)
    for x in range(8):
        limit[np.bincount(set_of[least <= x], minlength=len(which)) < agreeing] = x
    number = (np.arange(n_groups) - base[set_of]).astype(np.uint64)
    tag = band[which][set_of].astype(np.uint64) << np.uint64(40) | number << np.uint64(4)
    out_set, out_sign = [], []
    for i, subset in enumerate(subsets):
        keep = counts[:, i] > limit[set_of]
        sign = mixed(tag + np.uint64(i))
        for j in subset:
            sign = mixed(sign + content[:, j])
        out_set.append(which[set_of[keep]])
        out_sign.append(sign[keep])
    return np.concatenate(out_set), np.concatenate(out_sign).view(np.int64)


def _sets_of(docs: DataFrame, size: int) -> DataFrame:
    """``n_shingles`` and set ``key`` of each row of ``docs`` (``id, text_key, text``)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            elements, first = gram_sets(batch.column(2), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(first)), pa.array(set_keys(elements, first))],
                ["id", "text_key", "n_shingles", "key"],
            )

    return docs.mapInArrow(measure, "id long, text_key long, n_shingles long, key long")


def _signed_classes(docs: DataFrame, size: int, similarity: float, turn: int) -> DataFrame:
    """``sign`` and class ``key`` of every document's set, for the signatures of one of ``ROUNDS``; copies within a batch sign once."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            elements, first = gram_sets(batch.column(0), size)
            keys = set_keys(elements, first)
            one_each = np.zeros(len(keys), bool)
            one_each[np.unique(keys, return_index=True)[1]] = True
            which, signs = signatures(elements, first, similarity)
            keep = one_each[which] & (signs % ROUNDS == turn)
            yield pa.RecordBatch.from_arrays([pa.array(signs[keep]), pa.array(keys[which[keep]])], ["sign", "key"])

    return docs.select("text").mapInArrow(sign, "sign long, key long")


def _elements(docs: DataFrame, size: int) -> DataFrame:
    """``key`` and ``elements`` (``to_bytes``, ascending) of each row of ``docs`` (``key, text``)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            elements, first = gram_sets(batch.column(1), size)
            sets = [to_bytes(elements[a:b]) for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["key", "elements"])

    return docs.mapInArrow(read, "key long, elements binary")


def _common_differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a`` and ``common`` (binary): elements in which two or more of a center's shown members differ from it, rarest first.

    They only order the lists of differences, so which members are shown changes no result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common = []
            for center, members in zip(batch.column(1), batch.column(2)):
                center = from_bytes(center.as_py())
                differing = [np.setxor1d(center, from_bytes(m.as_py()), assume_unique=True) for m in members]
                element, n = np.unique(np.concatenate(differing), return_counts=True)
                element, n = element[n > 1], n[n > 1]
                common.append(element[np.argsort(n, kind="stable")].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(common, pa.binary())], ["a", "common"])

    # Only large groups need it: a small one has few pairs whatever the order.
    places = pairs.groupBy("a", F.pmod(F.xxhash64("b"), F.lit(SHOWN)).alias("place")).agg(F.min("b").alias("key"))
    shown = places.groupBy("a").agg(F.collect_list("key").alias("keys")).where(F.size("keys") >= SHOWN // 2)
    members = shown.select("a", F.explode("keys").alias("key")).join(sets, "key").groupBy("a").agg(F.collect_list("elements").alias("members"))
    centers = sets.select(F.col("key").alias("a"), "elements")
    return members.join(centers, "a").select("a", "elements", "members").mapInArrow(count, "a long, common binary")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of classes ``a``, ``b`` with their elements ``x`` and ``y``."""
    x = sets.select(F.col("key").alias("a"), F.col("elements").alias("x"))
    y = sets.select(F.col("key").alias("b"), F.col("elements").alias("y"))
    return pairs.join(x, "a").join(y, "b")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes ``a``, ``b`` with their Jaccard similarity ``alike`` and whether they are ``linked``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, alike = [], []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = from_bytes(x.as_py()), from_bytes(y.as_py())
                both = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
                either = len(x) + len(y) - both
                linked.append(100 * both >= percent * either)
                alike.append(both / either)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), pa.array(alike, pa.float64())],
                ["a", "b", "linked", "alike"],
            )

    return _with_sets(pairs, sets).select("a", "b", "x", "y").mapInArrow(compare, "a long, b long, linked boolean, alike double")


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """One bit for each of 512 bins of elements: whether the bin holds an odd number.

    The sketches of two sets differ in at most as many bits as the sets differ in elements.
    """
    odd = np.bincount((elements % np.uint64(64 * len(SKETCH))).astype(np.int64), minlength=64 * len(SKETCH)) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _differences(pairs: DataFrame, sets: DataFrame, percent: int, common: DataFrame) -> DataFrame:
    """First elements of what tells class ``b`` from its center ``a``, the common ones last.

    ``at`` is such an element together with ``a``; ``near`` marks the earlier half, enough for
    meeting a longer difference.  ``size`` counts the whole difference, ``rest`` the part from this
    element on, and ``whole`` the set of ``b``; ``component`` passes through.  Elements that many
    members may have come with the ``parity_sketch`` of the whole difference, others with zeros.
    """
    bound = (100 - percent) / (100 + percent)

    def first_elements(a: int, x: np.ndarray, y: np.ndarray, usual: bytes | None) -> tuple[np.ndarray, int, int, np.ndarray]:
        """First elements of the difference, the most that a set linked to ``y`` differs by, the whole difference's size, and sketches."""
        most = int(bound * len(y) * (1 + 100 / percent) + 1e-9)
        apart = np.setxor1d(x, y, assume_unique=True)
        # What the center lacks is mostly an edit of this member alone, what it has can be missing elsewhere too.
        rank = np.where(x[np.minimum(np.searchsorted(x, apart), len(x) - 1)] == apart, -1, -2)
        if usual:
            common = np.frombuffer(usual, np.uint64)
            by_value = np.argsort(common)
            place = np.minimum(np.searchsorted(common[by_value], apart), len(common) - 1)
            rank = np.where(common[by_value][place] == apart, by_value[place], rank)
        order = np.argsort(rank, kind="stable")[: most + 1]
        sketches = (rank[order] >= 0)[:, None] * parity_sketch(apart)
        return mixed(apart[order] ^ mixed(np.array([a]).view(np.uint64))), most, len(apart), sketches

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(7)]
            sketches = [np.zeros((0, len(SKETCH)), np.int64)]
            for a, b, component, x, y, usual in zip(*(c.to_pylist() for c in batch.columns)):
                x, y = from_bytes(x), from_bytes(y)
                at, most, size, sketch = first_elements(a, x, y, usual)
                sketches.append(sketch)
                place = np.arange(len(at))
                same = [np.full(len(at), v) for v in (b, component, size, len(y))]
                for column, values in zip(columns, (at.view(np.int64), place <= most // 2, size - place, *same)):
                    column.append(values)
            at, near, rest, b, component, size, whole = map(np.concatenate, columns)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (at, near.astype(bool), rest, b, component, size, whole, *np.concatenate(sketches).T.copy())],
                ["at", "near", "rest", "b", "component", "size", "whole", *SKETCH],
            )

    # Joined before the sets, which are far larger and would all be shuffled once more after them.
    rows = _with_sets(pairs.join(common, "a", "left"), sets).select("a", "b", "component", "x", "y", "common")
    sketch = ", ".join(f"{name} long" for name in SKETCH)
    return rows.mapInArrow(differ, f"at long, near boolean, rest long, b long, component long, size long, whole long, {sketch}")


def _shared(lists: DataFrame, folder: str) -> DataFrame:
    """The rows of ``_differences`` whose element tells apart classes of several components.

    ``hub`` is the class with that element which differs least from the center, ``holders`` counts
    the classes with it.  Most elements belong to one class alone, so few rows stay.
    """
    same = Window.partitionBy("at")
    found = []
    for turn in range(ROUNDS):
        own = lists.where(F.pmod("at", F.lit(ROUNDS)) == turn).withColumns(
            {
                "hub": F.min(F.struct("size", "b")).over(same),
                "holders": F.count(F.lit(1)).over(same),
                "least": F.min("component").over(same),
                "most": F.max("component").over(same),
            }
        )
        found.append(stored(own.where("least != most").drop("least", "most"), "shared", folder))
    return reduce(DataFrame.unionByName, found)


def _hubs(shared: DataFrame) -> DataFrame:
    """Each class ``a`` with two hubs ``b`` that are likely to be similar, from the rows of ``_shared``.

    One has few differences besides those of ``a``, the other has differences that few classes share:
    what sets the center itself apart is in every list and tells no copies from others.
    """
    met = shared.where("b != hub.b").groupBy(F.col("b").alias("a"), F.col("hub.b").alias("b")).agg(
        (2 * F.count(F.lit(1)) - F.min("hub.size")).alias("promise"), F.sum(1 / F.col("holders")).alias("rarity")
    )
    best = [F.max_by("b", F.struct(by, "b")) for by in ("promise", "rarity")]
    return met.groupBy("a").agg(F.array_distinct(F.array(*best)).alias("hubs")).select("a", F.explode("hubs").alias("b"))


def _missed(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of classes that may be similar though in different components, from the rows of ``_shared``.

    ``promise`` is higher the more of their differences from the center they share.
    """
    near = shared.where("near").select("at", *[F.col(c).alias(f"other_{c}") for c in ("b", "component", "rest", "size", "whole", *SKETCH)])
    # Similar sets share at least half of what their differences have beyond the most they may
    # differ by, and from their first shared element on both lists must still be that long.
    apart = F.floor((F.col("whole") + F.col("other_whole")) * (100 - percent) / (100 + percent) + 1e-9)
    needed = F.col("size") + F.col("other_size") - apart
    unlike = sum((F.bit_count(F.col(s).bitwiseXOR(F.col(f"other_{s}"))) for s in SKETCH), F.lit(0))
    return (
        shared.join(near, "at")
        .where("component != other_component and other_size <= size")
        .where((2 * F.least("rest", "other_rest") >= needed) & (unlike <= apart))
        .groupBy(F.least("b", "other_b").alias("a"), F.greatest("b", "other_b").alias("b"))
        .agg((2 * F.count(F.lit(1)) - F.max(F.col("size") + F.col("other_size"))).alias("promise"))
    )


def _centered(met: DataFrame) -> DataFrame:
    """Groups of classes (``a``: center, ``b``: each other member) from those that share signatures with the class ``first``.

    A group's center is the member that is in most groups, or a still more frequent center of
    one of its members.  So the many groups that the signatures of edited copies make become few.
    """
    members = met.unionByName(met.select("first", F.col("first").alias("key")).distinct())
    frequent = members.groupBy("key").agg(F.struct(F.count(F.lit(1)), "key").alias("best"))
    for _ in range(2):
        best = members.join(frequent, "key").groupBy("first").agg(F.max("best").alias("best"))
        centered = members.join(best, "first")
        frequent = centered.groupBy("key").agg(F.max("best").alias("best"))
    return centered.select(F.col("best.key").alias("a"), F.col("key").alias("b")).where("a != b").distinct()


def _linked_classes(pairs: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """``key`` and ``component`` of every class that links to another, given each group's ``pairs`` (``a``: center, ``b``)."""
    first = stored(_compared(pairs, sets, percent), "compared", folder)
    open_groups = (
        first.groupBy("a")
        .agg(F.max_by("b", F.struct("alike", "b")).alias("middle"), F.every("linked").alias("done"))
        .where("not done")
    )
    members = stored(
        first.join(open_groups, "a").where("b != middle").select(F.col("middle").alias("a"), "b").distinct(), "members", folder
    )
    second = stored(_compared(members, sets, percent), "compared", folder)
    links = first.unionByName(second).where("linked").select("a", "b")
    found = components(links, folder)

    labelled = members.join(found.select(F.col("node").alias("b"), "component"), "b", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "b"))
    several = labelled.groupBy("a").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    groups = labelled.join(several, "a", "left_semi")
    common = stored(_common_differences(groups, sets), "common", folder)
    shared = _shared(stored(_differences(groups, sets, percent, common), "differences", folder), folder)

    # Copies with an edit in common mostly link to the one that has little else, which spares comparing all of them.
    found = _joined(found, _compared(_hubs(shared), sets, percent).where("linked"), folder)
    now = found.select(F.col("node").alias("b"), F.col("component").alias("joined"))
    shared = shared.join(now, "b", "left").withColumn("component", F.coalesce("joined", "component")).drop("joined")
    missed = stored(_missed(shared, percent), "missed", folder)

    # One link joins a class to a component, so the likeliest partner of each comes first.
    likeliest = [
        missed.groupBy(one).agg(F.max_by(other, F.struct("promise", other)).alias(other)).select("a", "b")
        for one, other in (("a", "b"), ("b", "a"))
    ]
    late = _compared(likeliest[0].union(likeliest[1]).distinct(), sets, percent).where("linked")
    found = _joined(found, late, folder)
    for end in ("a", "b"):
        own = found.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component"))
        missed = missed.join(own, end, "left")
    apart = missed.where("not coalesce(a_component = b_component, false)").select("a", "b")
    return _joined(found, _compared(apart, sets, percent).where("linked"), folder)


def _joined(found: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``found`` components with further ``links``."""
    return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links.select("a", "b")), folder)


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """Groups of documents joined by links, a row for each of ``docs``.

    Columns: ``doc_id``, ``n_shingles``, ``component_id``, ``text_key`` (``xxhash64`` of the text)
    and ``group_key``, one value per group and null for a document without words.

    Two documents link when their sets of ``size``-word shingles (see ``gram_sets``) have
    ``100 * intersection >= percent * union``.  ``component_id`` is the smallest ``doc_id`` that
    links reach, the document's own included; a document without words reaches only itself.
    ``doc_id`` is an integer; rows with a null id can be linked, and the group's smallest id
    is null only if all its ids are.  ``percent`` is at least 72, so that sizes of linked sets
    lie in neighbouring bands.
    """
    with scratch_folder(docs.sparkSession) as folder:
        own = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
        profiles = stored(_sets_of(own, size), "sets", folder)
        rounds = []
        for turn in range(ROUNDS):
            signed = _signed_classes(own, size, percent / 100, turn)
            met = signed.withColumn("first", F.min("key").over(Window.partitionBy("sign"))).where("key != first")
            rounds.append(stored(met.select("first", "key").distinct(), "met", folder))
        pairs = stored(_centered(reduce(DataFrame.unionByName, rounds).distinct()), "pairs", folder)

        involved = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        holders = profiles.where("key != 0").groupBy("key").agg(F.min(F.struct("text_key", "id")).alias("of")).join(involved, "key")
        texts = own.join(holders.select("key", "of.text_key", F.col("of.id").alias("holder")), "text_key")
        # Texts already lie together by their key, so repeated rows go without another shuffle.
        chosen = texts.where(F.col("id").eqNullSafe(F.col("holder"))).dropDuplicates(["text_key"]).select("key", "text")
        with keyed_table(_elements(chosen, size), "key", "elements", folder) as sets:
            found = _linked_classes(pairs, sets, percent, folder).select(F.col("node").alias("key"), "component")

        # Documents without words have no class; each is a group of its own.
        placed = profiles.join(found, "key", "left").withColumn("component", F.coalesce("component", "key"))
        smallest = placed.where("key != 0").groupBy("component").agg(F.min("id").alias("smallest"))
        groups = placed.join(smallest, "component", "left").select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            F.coalesce("smallest", "id").alias("component_id"),
            "text_key",
            F.when(F.col("key") != 0, F.col("component")).alias("group_key"),
        )
        return stored(groups, "groups")


def one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` that represent their group of ``similar_groups``: its smallest id.

    Documents without words all stay, but for repeated rows.
    """
    first = groups.where("group_key is not null").groupBy("group_key").agg(F.min(F.struct("doc_id", "text_key")).alias("of"))
    chosen = first.select("of.*").unionByName(groups.where("group_key is null").select("doc_id", "text_key").distinct())
    key = unused(docs, "_text_key")
    first_id, kept_key = unused(docs, "_first_id"), unused(docs, "_kept_key")
    chosen = chosen.select(F.col("doc_id").alias(first_id), F.col("text_key").alias(kept_key))
    keyed = docs.withColumn(key, F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col(first_id)) & (F.col(key) == F.col(kept_key))
    return keyed.join(chosen, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)
