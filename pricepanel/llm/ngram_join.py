"""Exact Jaccard join on word shingles through groups of similar documents.

1. Documents with equal shingle sets become one set.
2. Sets that can be similar are found by signatures: the shingles are dealt
   into more parts than two similar sets can have differences, so at least one
   part is the same in both. A part holds several shingles, so a passage that
   many documents share doesn't bring them together.
3. The sets that share a signature form a group around the one with the smallest
   id. The group's centre is compared with every member. A member that isn't
   linked to the centre queries the group: the number of its shingles in the union
   of the group's shingles bounds what it can share with anyone. The group is opened
   only for members that can reach the threshold within these bounds, and two members
   that meet in several groups are compared in the first one only.
4. A large group is divided, and its parts are opened one by one. Members of different
   parts that aren't connected by then are found by their rarest shingles: two similar
   sets share one of the few that each holds beyond what the threshold asks for. So a
   member meets those with the same rare passage, not the whole group.

Every pair that meets the threshold is linked or connected through the centre,
so the components are exact. Links are never listed for all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.components import connected_components
from pricepanel.llm.texts import stored, text_slices
from pricepanel.session import broadcast_if_small

GROUP_ROWS = 500  # members of a group that one task compares
CENTRE_COLUMNS = 4_096
BUCKET_SIGNATURES = 1_000_000
TALLY_BITS = 20  # log2 of the counters that tell rare shingles from frequent ones
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_33, _32 = np.uint64(33), np.uint64(32)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _33)) * _MIX
    return values ^ (values >> _33)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted hashes of a text's distinct runs of ``size`` words, A-Z in lower case.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * _ODD + hashes[k : k + len(runs)]
    return np.unique(_mixed(runs))


def set_id(found: np.ndarray) -> int:
    """A 63-bit digest of a set of shingles."""
    return int(_mixed(_mixed(found * _ODD).sum(keepdims=True) + np.uint64(len(found)))[0] >> np.uint64(1))


def signatures(found: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two sets share one if their Jaccard similarity is ``percent`` or more.

    Sizes are banded so that similar sets are in the same or in neighbouring
    bands; a set takes part in the schemes of its own band and the one below.
    Two sets of a scheme differ in at most ``most`` shingles, so more than ``spare``
    parts are equal. Parts with fewer than two shingles say little about a set: one
    common phrase would bring thousands together. They count only for a set that has
    more than ``spare`` of them, and empty parts only if more than ``spare`` are empty;
    otherwise an equal part with more shingles exists anyway.
    """
    ratio, out = 100 / percent, []
    band = int(math.log(len(found)) / math.log(ratio) + 1e-9)
    for scheme in (band - 1, band):
        if scheme < 0:
            continue
        most = (100 - percent) / (100 + percent) * (ratio ** (scheme + 1) + ratio ** (scheme + 2))
        spare = 3 + int(most) // 5
        parts = int(most + 1e-6) + 1 + spare
        at = ((found >> _32) * np.uint64(parts)) >> _32
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        sums, single, at = np.add.reduceat(found, first), np.diff(np.append(first, len(found))) == 1, at[first]
        empty = parts - len(at)
        if empty > spare:
            others = np.setdiff1d(np.arange(parts, dtype=np.uint64), at)
            sums, at = np.concatenate([sums, np.zeros(empty, np.uint64)]), np.concatenate([at, others])
        elif empty + single.sum() <= spare:
            sums, at = sums[~single], at[~single]
        out.append(_mixed(sums + _mixed((at + np.uint64(scheme << 32)) * _ODD)))
    return np.concatenate(out)


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` (null without words) of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = [shingles(t, size) for t in batch.column("text").to_pylist()]
            ids = pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), ids], names=["doc_id", "n_shingles", "set_id"]
            )

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_id long")


def _stars(docs: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """``centre`` and ``member``: sets that share a signature with the smallest such set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # copies of a set add nothing
        for batch in text_slices(batches, "text"):
            signs, sets = [], []
            for text in batch.column("text").to_pylist():
                found = shingles(text, size)
                own = set_id(found)
                if len(found) and own not in done:
                    done.add(own)
                    signs.append(signatures(found, percent))
                    sets.append(np.full(len(signs[-1]), own))
            if not signs:
                continue
            sign_of, set_of = np.concatenate(signs), np.concatenate(sets)
            bucket = ((sign_of >> _32) * np.uint64(buckets) >> _32).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bucket = bucket[order]
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket[np.concatenate([[0], cuts])]),
                    pa.array([p.tobytes() for p in np.split(sign_of[order], cuts)], pa.binary()),
                    pa.array([p.tobytes() for p in np.split(set_of[order], cuts)], pa.binary()),
                ],
                names=["bucket", "signs", "sets"],
            )

    def gather(table: pa.Table) -> pa.Table:
        signs = np.frombuffer(b"".join(table["signs"].to_pylist()), np.uint64)
        sets = np.frombuffer(b"".join(table["sets"].to_pylist()), np.int64)
        order = np.argsort(signs)
        signs, sets = signs[order], sets[order]
        first = np.flatnonzero(np.concatenate([[True], signs[1:] != signs[:-1]]))
        lengths = np.diff(np.append(first, len(signs)))
        centre = np.repeat(np.minimum.reduceat(sets, first), lengths)
        other = centre != sets
        pairs = np.unique(np.stack([centre[other], sets[other]], axis=1), axis=0)
        return pa.table({"centre": pairs[:, 0], "member": pairs[:, 1]})

    signed = docs.select("text").mapInArrow(sign, "bucket long, signs binary, sets binary")
    return signed.groupBy("bucket").applyInArrow(gather, "centre long, member long").distinct()


def _share_a_value(lists: list[np.ndarray]) -> np.ndarray:
    """For every pair of ``lists`` whether some value is in both."""
    shared = np.zeros((len(lists), len(lists)), bool)
    values, column = np.unique(np.concatenate(lists), return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, row = column[order], np.repeat(np.arange(len(lists)), [len(x) for x in lists])[order]
    for start in range(0, len(values), CENTRE_COLUMNS):
        a, b = np.searchsorted(column, [start, start + CENTRE_COLUMNS])
        has = np.zeros((len(lists), CENTRE_COLUMNS), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        shared |= has @ has.T > 0
    return shared


def _shingle_counts(rows: DataFrame, size: int) -> np.ndarray:
    """How many shingles of the texts of ``rows`` fall to each counter.

    The counters only order the shingles, so it does no harm that several share one.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << TALLY_BITS, np.int64)
        for batch in text_slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                np.add.at(held, _counter(shingles(text, size)), 1)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], names=["counter", "held"])

    found = rows.select("text").mapInArrow(tally, "counter long, held long").groupBy("counter").agg(F.sum("held").alias("held")).toArrow()
    counts = np.zeros(1 << TALLY_BITS, np.int64)
    counts[found["counter"].to_numpy()] = found["held"].to_numpy()
    return counts


def _counter(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - TALLY_BITS)).astype(np.int64)


def _possible_pairs(table: pa.Table) -> pa.Table:
    """``centre`` and ``member``: sets with a rare shingle in common that may be similar and aren't connected.

    Each row is a set with one of its rarest shingles; ``most`` is the largest size of a
    set that can be similar if this is the first shingle they share.
    """
    columns = ("shingle", "member", "label", "size", "most")
    rows = np.stack([table[c].to_numpy() for c in columns])
    rows = rows[:, np.argsort(rows[0], kind="stable")]

    def groups() -> tuple[np.ndarray, np.ndarray]:
        first = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
        return first, np.diff(np.append(first, rows.shape[1]))

    for _ in range(2):  # without the rows that have no partner, others may have none either
        if not rows.shape[1]:
            break
        first, lengths = groups()
        spread = np.minimum.reduceat(rows[2], first) != np.maximum.reduceat(rows[2], first)
        least, most = np.minimum.reduceat(rows[3], first), np.maximum.reduceat(rows[4], first)
        rows = rows[:, np.repeat(spread, lengths) & (rows[4] >= np.repeat(least, lengths)) & (rows[3] <= np.repeat(most, lengths))]
    pairs = [np.zeros((2, 0), np.int64)]
    for start, length in zip(*groups()) if rows.shape[1] else ():
        _, member, label, size, most = rows[:, start : start + length]
        names, counts = np.unique(label, return_counts=True)
        asking = label != names[counts.argmax()]  # the largest component needn't query the others as well
        for i in np.flatnonzero(asking):
            able = (size <= most[i]) & (most >= size[i]) & (label != label[i]) & (~asking | (member > member[i]))
            pairs.append(np.stack([np.full(able.sum(), member[i]), member[able]]))
    found = np.unique(np.concatenate(pairs, axis=1), axis=1)
    return pa.table({"centre": found[0], "member": found[1]})


def _rare_pairs(rows: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """Pairs of sets with different labels that their rarest shingles allow to be similar.

    ``rows`` has ``member``, ``label`` and ``text``. In any fixed order of the shingles,
    similar sets share one among the first that each can do without. With the rarest first,
    few other sets have it. No similar pair is missed.
    """
    counts = _shingle_counts(rows, size)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            out = [np.zeros((5, 0), np.int64)]
            for member, label, text in zip(*(batch.column(c).to_pylist() for c in ("member", "label", "text"))):
                found = shingles(text, size)
                n = len(found)
                if not n or set_id(found) != member:
                    continue
                held = counts[_counter(found)]
                first = np.lexsort((found, held))[: n + 1 + -n * percent // 100]
                most = (100 + percent) * (n - np.arange(len(first))) // percent - n
                shared = held[first] > 1
                same = np.ones(shared.sum(), np.int64)
                out.append(np.stack([found[first][shared].view(np.int64), same * member, same * label, same * n, most[shared]]))
            columns = np.concatenate(out, axis=1)
            bucket = (_mixed(columns[0].view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (bucket, *columns)], names=schema.replace(" long", "").split(", "))

    schema = "bucket long, shingle long, member long, label long, size long, most long"
    rare = rows.select("member", "label", "text").mapInArrow(rarest, schema)
    return rare.groupBy("bucket").applyInArrow(_possible_pairs, "centre long, member long").distinct()


class _Group:
    """The shingle sets of some members, and how much of each is in another set."""

    def __init__(self, table: pa.Table, size: int, percent: int):
        sets = [shingles(t, size) for t in table["text"].to_pylist()]
        ids = table["member"].to_numpy()
        # An id that several documents share may bring other texts along.
        right = [i for i, s in enumerate(sets) if len(s) and set_id(s) == ids[i]]
        self.ids, self.sets, self.percent = ids[right], [sets[i] for i in right], percent
        self.sizes = np.array([len(s) for s in self.sets], np.int64)
        self.rows = np.arange(len(self.sets))
        self.common = np.zeros(len(self.sets), np.int64)  # the most shingles that a row can share with another
        earlier = table["earlier"].to_pylist()
        self.met = _share_a_value([np.array(earlier[i], np.int64) for i in right]) if right else np.zeros((0, 0), bool)

    def similar(self, found: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Those of ``rows`` whose sets meet the threshold with the set ``found``."""
        if not len(rows):
            return rows
        sizes = self.sizes[rows]
        shingle = np.concatenate([self.sets[i] for i in rows])
        at = np.minimum(np.searchsorted(found, shingle), len(found) - 1)
        shared = np.add.reduceat((found[at] == shingle).astype(np.int64), np.cumsum(sizes) - sizes)
        return rows[100 * shared >= self.percent * (sizes + len(found) - shared)]

    def connect(self, row: int, rows: np.ndarray, labels: np.ndarray) -> list[tuple[int, int]]:
        """Links from ``row`` to the components among ``rows`` that have a similar set.

        ``labels`` names every row's component and is brought up to date. Rows of
        the same component as ``row``, those it meets in an earlier group and those that
        can't share enough with it aren't compared.
        """
        most = np.minimum(self.common[row], self.common[rows])
        able = 100 * most >= self.percent * (self.sizes[row] + self.sizes[rows] - most)
        similar = self.similar(self.sets[row], rows[able & (labels[rows] != labels[row]) & ~self.met[row, rows]])
        if not len(similar):
            return []
        found, first = np.unique(labels[similar], return_index=True)
        labels[np.isin(labels, found)] = labels[row]
        return [(int(self.ids[row]), int(self.ids[i])) for i in similar[first]]

    def bound_all(self) -> None:
        """Note how many shingles of each row are in some other row's set as well."""
        _, of, held = np.unique(np.concatenate(self.sets), return_inverse=True, return_counts=True)
        self.common = np.add.reduceat((held[of] > 1).astype(np.int64), np.cumsum(self.sizes) - self.sizes)


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` (distinct runs of ``size`` words) and
    ``component_id`` (the smallest doc_id reachable) for every row of ``docs``.
    Null and blank texts have no shingles and link with nothing; repeated rows
    link with each other. Whole texts count, whatever their length.
    """
    sets = stored(document_sets(docs, size), "shingle-sets")
    signs = (sets.agg(F.sum("n_shingles")).first()[0] or 0) * 4 * (100 - percent) // (100 + percent)
    buckets = 1 + signs // BUCKET_SIGNATURES
    stars = stored(_stars(docs, size, percent, buckets), "shingle-groups")
    first = sets.where("set_id is not null").groupBy(F.col("set_id").alias("member")).agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select("doc_id", "text")

    def with_texts(rows: DataFrame) -> DataFrame:
        wanted = broadcast_if_small(rows.select("doc_id").distinct())  # if so, other texts aren't shuffled
        return texts.join(wanted, "doc_id", "left_semi").join(rows, "doc_id")

    def parts_of(stars: DataFrame) -> DataFrame:
        return stars.groupBy("centre").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("parts"))

    def compare(stars: DataFrame, opened: bool) -> DataFrame:
        """Links between centres and members and, if the groups are ``opened``, among the members of each part."""

        def link(table: pa.Table) -> pa.Table:
            group = _Group(table, size, percent)
            centre = table["centre"][0].as_py()
            at, pairs = np.flatnonzero(group.ids == centre), []
            if len(at):
                linked = group.similar(group.sets[at[0]], group.rows)
                pairs = [(centre, int(m)) for m in group.ids[linked]]
                if opened:
                    labels = group.rows.copy()
                    labels[linked] = at[0]
                    group.bound_all()
                    for i in np.setdiff1d(group.rows, linked):
                        pairs += group.connect(i, group.rows, labels)
            return pa.table([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

        parts = parts_of(stars)
        # Each member knows the earlier groups it is in, so that no pair is compared in two of them.
        members = stars.groupBy("member").agg(F.collect_list("centre").alias("centres")).join(first, "member")
        earlier = F.filter("centres", lambda c: c < F.col("centre")) if opened else F.array().cast("array<long>")
        part = F.pmod(F.xxhash64("member"), F.col("parts")).cast("int")
        members = members.select("*", F.explode("centres").alias("centre")).join(parts, "centre")
        members = members.select("centre", part.alias("part"), "member", "doc_id", earlier.alias("earlier"))
        every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        centres = parts.join(first, F.col("centre") == F.col("member"))
        centres = centres.select("centre", every_part.alias("part"), "member", "doc_id", F.array().cast("array<long>").alias("earlier"))
        rows = with_texts(stored(members.union(centres), "group-members")).select("centre", "part", "member", "earlier", "text")
        return stored(rows.groupBy("centre", "part").applyInArrow(link, "a long, b long"), "shingle-links")

    links = compare(stars, opened=True)
    divided = stars.join(parts_of(stars).where("parts > 1"), "centre", "left_semi")
    if not divided.isEmpty():
        # Members of different parts need to be compared only if they aren't connected yet.
        known = connected_components(links)
        labels = divided.select("member").distinct().join(known, F.col("member") == F.col("node"), "left")
        labels = labels.select("member", F.coalesce("component", "member").alias("label"))
        left = with_texts(stored(labels.join(first, "member"), "divided-members"))
        links = links.union(compare(stored(_rare_pairs(left, size, percent, buckets), "rare-pairs"), opened=False))
    links = links.distinct()
    side = lambda name: first.select(F.col("member").alias(name), F.col("doc_id").alias(f"{name}_doc"))
    named = links.join(side("a"), "a").join(side("b"), "b").select(F.col("a_doc").alias("a"), F.col("b_doc").alias("b"))
    components = connected_components(named).select(F.col("node").alias("first_doc"), "component")
    of_set = first.select(F.col("member").alias("set_id"), F.col("doc_id").alias("first_doc")).join(components, "first_doc", "left")
    of_set = of_set.select("set_id", F.coalesce("component", "first_doc").alias("component_id"))
    return sets.join(of_set, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
