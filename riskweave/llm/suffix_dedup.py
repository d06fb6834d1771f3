"""Exact substring deduplication across documents, using a distributed suffix sort.

1. Each document block selects the suffixes that start at :mod:`anchors <riskweave.llm.anchors>`,
   and a global count of anchor hashes filters out those that occur only once in the corpus.
2. The block sorts the rest and shuffles them to mergers as front-coded runs, partitioned by anchor.
   Suffixes that are identical, including their context, are deduplicated before the shuffle.
   Relays on the :mod:`route <riskweave.llm.routes>` do the same with the runs of many blocks, so a
   merger receives a bounded number of runs no matter how many blocks contain a passage.
3. Each merger combines its runs with an LCP loser tree, producing one partition of a sparse suffix
   array and its LCP array. Two windows match if their suffixes lie in the same sufficiently deep
   LCP interval and the bytes preceding the anchor are equal.
4. Matches are sent back to the blocks, which remove the windows found in an earlier document.

Hashes are used only for filtering and partitioning. Matching compares bytes, so the result is
exact. To avoid skew, each window of a hot anchor is sent as a separate suffix, partitioned by the
window's full content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from riskweave.llm import string_merge
from riskweave.llm.anchors import Anchors, find_anchors, hash_strings, extract_strings
from riskweave.llm.blocks import (
    BLOCK_BYTES,
    COUNTS_SCHEMA,
    DocumentBlocks,
    DistributedCounter,
    group_by_destination,
    get_block_id,
)
from riskweave.llm.documents import restore_document_schema, to_text_rows
from riskweave.llm.ragged import (
    to_binary_array,
    flatten,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from riskweave.llm.routes import FAN_OUT, MultiHopRouter

MIN_LENGTH = 50
HOT_ANCHOR_THRESHOLD = 20_000
SUFFIXES_PER_SORT = 2**17

# A match covers "count" consecutive windows starting at block offset "first". They are duplicates
# if "like" is CONFIRMED_MATCH; otherwise they inherit the status of the windows at offset "like".
MATCH_DTYPE = np.dtype([("first", "<i4"), ("count", "u1"), ("like", "<i4")])
CONFIRMED_MATCH = -1

# Per-suffix fields stored in a run, in addition to the front-coded bytes and the left context.
RUN_FIELDS = {
    "lcps": "u1",
    "lengths": "u1",
    "lead_lengths": "u1",
    "doc_ids": "<i8",
    "places": "<i4",
}
# Each row is either a sorted run or matches addressed to "block". Only relayed runs need "origins",
# the source block of each suffix. "routed_by" is the length in bytes of the partition key prefix.
RUN_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("merger", "block", "routed_by")]
    + [
        (name, pa.binary())
        for name in ("findings", "tails", "leads", "origins", *RUN_FIELDS)
    ]
)
MATCHES_SCHEMA = "block long, findings binary"
RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    common_anchor: int = HOT_ANCHOR_THRESHOLD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans``, the ``kept`` bytes and ``other``
    for each row. Substrings are matched against the original input and never span documents;
    repeats within a single document are preserved. With ``whole_characters``, partially matched
    characters are preserved so that ``kept`` can be decoded. Null text is treated as empty. Rows
    with the same id are not deduplicated against each other, and rows with a null id are dropped.
    The last three parameters only affect how the work is distributed.
    """
    if not 4 <= min_length <= 255:
        raise ValueError("min_length must be from 4 to 255")
    text_df = to_text_rows(docs).drop("text_hash")
    blocks = DocumentBlocks.of(text_df, block_bytes)
    router = MultiHopRouter(blocks.count, fan_out)
    stages = _DedupStages(
        min_length, DistributedCounter(router), common_anchor, whole_characters
    )
    totals_df = stages.tally.summed(blocks.apply(stages.count_anchors, COUNTS_SCHEMA))
    runs_df = blocks.apply_with(
        totals_df, stages.sort_suffixes, from_arrow_schema(RUN_SCHEMA)
    )
    for hop in range(2, router.hops + 1):
        runs_df = _relay_runs(runs_df, stages, hop)
    matches_df = runs_df.groupBy("merger").applyInArrow(
        lambda group: stages.merge(group), MATCHES_SCHEMA
    )
    schema = StructType.fromDDL(RESULT_SCHEMA).add(text_df.schema["other"])
    return blocks.apply_with(matches_df, stages.cut, schema)


def drop_repeated_passages(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove duplicate passages from ``docs`` and drop documents that become empty as a result."""
    deduped_df = remove_repeated_passages(docs, min_length, whole_characters=True)
    remaining_df = deduped_df.where("length(kept) > 0 OR n_bytes = 0")
    return restore_document_schema(
        remaining_df.withColumn("text", col("kept").cast("string")), docs
    )


def _relay_runs(runs_df: DataFrame, stages: _DedupStages, hop: int) -> DataFrame:
    return runs_df.groupBy("merger").applyInArrow(
        lambda group: stages.relay(group, hop), runs_df.schema
    )


class _Suffixes(NamedTuple):
    """Suffixes, each truncated at the end of its last window, with their source blocks.

    A suffix's *lead* is its left context: the bytes of its first window that precede it, reversed.
    """

    strings: np.ndarray
    lengths: np.ndarray
    leads: np.ndarray
    lead_lengths: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray
    origins: np.ndarray


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side deduplication stages, in execution order."""

    window: int
    tally: DistributedCounter
    common_anchor: int
    whole_characters: bool

    @property
    def anchor(self) -> int:
        """Anchor length. Longer anchors repeat less by chance; shorter ones cover more windows."""
        return min(24, self.window // 2)

    @property
    def lead_width(self) -> int:
        return self.window - self.anchor

    def count_anchors(self, block: pa.Table) -> pa.Table:
        keys, key_indices = self._anchors(block)[1]
        return self.tally.counts(block, keys, np.bincount(key_indices))

    def sort_suffixes(self, block: pa.Table, global_counts: pa.Table) -> pa.Table:
        anchors, (_, key_indices) = self._anchors(block)
        totals = self.tally.totals(global_counts)[key_indices]
        repeated = anchors.select((totals > 1) & (totals <= self.common_anchor))
        hot = anchors.select(totals > self.common_anchor).unfolded()
        node = get_block_id(block)
        tables = [RUN_SCHEMA.empty_table()]
        for selected, key_length in ((repeated, self.anchor), (hot, self.window)):
            for start in range(0, len(selected.places), SUFFIXES_PER_SORT):
                chunk = selected.select(slice(start, start + SUFFIXES_PER_SORT))
                tables += self._runs(
                    self._suffixes(block, chunk), key_length, node, hop=1
                )
        return pa.concat_tables(tables, promote_options="default")

    def relay(self, rows: pa.Table, hop: int) -> pa.Table:
        node = rows["merger"][0].as_py()
        tables = [rows.filter(pc.is_valid(rows["findings"]))]
        for key_length in pc.unique(rows["routed_by"]).drop_null().to_pylist():
            strings, fields = self._decoded(
                rows.filter(pc.equal(rows["routed_by"], key_length))
            )
            content = np.frombuffer(b"".join(strings), np.uint8)
            fields["strings"] = string_merge.pad_strings(
                content, fields["lengths"], self.window
            )
            order = np.lexsort((fields["places"], fields["doc_ids"]))
            suffixes = _Suffixes(*(fields[name][order] for name in _Suffixes._fields))
            tables += self._runs(suffixes, key_length, node, hop)
        return pa.concat_tables(tables, promote_options="default")

    def merge(self, rows: pa.Table) -> pa.Table:
        is_run = pc.is_null(rows["findings"])
        forwarded_matches = rows.filter(pc.invert(is_run)).select(["block", "findings"])
        runs = rows.filter(is_run)
        if not len(runs):
            return forwarded_matches
        strings, fields = self._decoded(runs)
        offsets = flatten(runs["lcps"])[1].tolist()
        merge_result = string_merge.merge_runs(
            strings, fields["lcps"].tolist(), offsets
        )
        order, lcps = map(np.int64, merge_result)
        merged = {name: column[order] for name, column in fields.items()} | {
            "lcps": lcps
        }

        shortest, longest = self._repeated_leads(merged)
        hits = np.flatnonzero(longest >= 0)
        hits = hits[np.argsort(merged["origins"][hits], kind="stable")]
        matches = _build_match_records(
            merged["places"] - longest, longest - shortest + 1, CONFIRMED_MATCH
        )[hits]
        block_ids, offsets = group_by_destination(merged["origins"][hits])
        new_matches = pa.table(
            {"block": block_ids, "findings": to_binary_array(matches, offsets)}
        )
        return pa.concat_tables([forwarded_matches, new_matches])

    def cut(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        content, offsets = flatten(block["text"])
        starts, ends = self._spans(
            flatten(matches["findings"], MATCH_DTYPE)[0], content, offsets
        )
        span_offsets = np.searchsorted(starts, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        edges = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), [len(content)])
        )
        deduped = content[np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    deduped, offsets - lengths_to_offsets(ends - starts)[span_offsets]
                ),
                "other": block["other"],
            }
        )

    def _anchors(
        self, block: pa.Table
    ) -> tuple[Anchors, tuple[np.ndarray, np.ndarray]]:
        content, offsets = flatten(block["text"])
        anchors = find_anchors(content, offsets, self.window, self.anchor)
        return anchors, self.tally.keys(
            hash_strings(content, anchors.places, self.anchor)
        )

    def _suffixes(self, block: pa.Table, anchors: Anchors) -> _Suffixes:
        content, offsets = flatten(block["text"])
        positions, window_starts, window_counts = anchors
        lead_lengths = (positions - window_starts).astype(np.uint8)
        lengths = (window_starts + window_counts - 1 + self.window - positions).astype(
            np.uint8
        )
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        return _Suffixes(
            strings=extract_strings(content, positions, lengths, self.window),
            lengths=lengths,
            leads=extract_strings(
                content[::-1], len(content) - positions, lead_lengths, self.lead_width
            ),
            lead_lengths=lead_lengths,
            doc_ids=block["doc_id"].to_numpy()[doc_indices],
            places=positions,
            origins=block["block"].to_numpy()[doc_indices],
        )

    def _runs(
        self, suffixes: _Suffixes, key_length: int, node: int, hop: int
    ) -> Iterator[pa.Table]:
        """Yield matches for locally deduplicated suffixes, then one sorted run per destination."""
        strings, lengths, leads, lead_lengths, doc_ids, positions, origins = suffixes
        router = self.tally.routes
        hashes = hash_strings(
            strings.ravel(), np.arange(len(strings)) * self.window, key_length
        )
        next_nodes = router.stops(node, hop, hashes % router.nodes)

        node_bytes = next_nodes.astype(">u4").view(np.uint8).reshape(-1, 4)
        order, rows = string_merge.sort_rows(
            node_bytes, strings, lengths, leads, lead_lengths
        )
        # The sort is stable and the input is ordered by id, so the earliest duplicate comes first.
        is_first = run_start_mask(rows)
        unique = order[is_first]
        canonical = np.empty_like(order)
        canonical[order] = unique[np.cumsum(is_first) - 1]
        yield self._twin_findings(suffixes, canonical, node)

        strings = strings[unique]
        lengths = lengths[unique]
        lead_lengths = lead_lengths[unique]
        destinations, bounds = group_by_destination(next_nodes[unique])
        lcps = string_merge.lcp_array(strings, lengths)
        lcps[bounds[:-1]] = 0
        tails = string_merge.front_code(strings, lengths, lcps)
        lead_bytes = leads[unique][
            string_merge.prefix_mask(lead_lengths, self.lead_width)
        ]
        fields = zip(
            RUN_FIELDS.items(),
            (lcps, lengths, lead_lengths, doc_ids[unique], positions[unique]),
        )
        columns = {
            name: to_binary_array(values.astype(dtype), bounds)
            for (name, dtype), values in fields
        }
        if hop > 1:
            columns["origins"] = to_binary_array(origins[unique].astype("<i4"), bounds)
        yield pa.table(
            {
                "merger": destinations,
                "block": np.full(len(destinations), node),
                "routed_by": np.full(len(destinations), key_length),
                "tails": to_binary_array(
                    tails, lengths_to_offsets(lengths - lcps)[bounds]
                ),
                "leads": to_binary_array(
                    lead_bytes, lengths_to_offsets(lead_lengths)[bounds]
                ),
                **columns,
            }
        )

    def _twin_findings(
        self, suffixes: _Suffixes, canonical: np.ndarray, node: int
    ) -> pa.Table:
        """Build matches for duplicates of an earlier, canonical suffix, keyed to ``node``."""
        duplicates = np.flatnonzero(canonical != np.arange(len(canonical)))
        duplicates = duplicates[np.argsort(suffixes.origins[duplicates], kind="stable")]
        starts = suffixes.places - suffixes.lead_lengths
        counts = suffixes.places + suffixes.lengths - self.window + 1 - starts
        refs = np.where(
            suffixes.doc_ids > suffixes.doc_ids[canonical],
            CONFIRMED_MATCH,
            starts[canonical],
        )
        block_ids, bounds = group_by_destination(suffixes.origins[duplicates])
        matches = to_binary_array(
            _build_match_records(starts, counts, refs)[duplicates], bounds
        )
        return pa.table(
            {
                "merger": np.full(len(block_ids), node),
                "block": block_ids,
                "findings": matches,
            }
        )

    def _decoded(self, runs: pa.Table) -> tuple[list[bytes], dict[str, np.ndarray]]:
        """Decode and concatenate the runs, returning the suffixes and their metadata fields."""
        fields = {
            name: flatten(runs[name], dtype)[0] for name, dtype in RUN_FIELDS.items()
        }
        if runs["origins"].null_count:
            run_lengths = pc.binary_length(runs["lcps"]).to_numpy()
            fields["origins"] = np.repeat(runs["block"].to_numpy(), run_lengths)
        else:
            fields["origins"] = flatten(runs["origins"], "<i4")[0]
        fields["leads"] = string_merge.pad_strings(
            flatten(runs["leads"])[0], fields["lead_lengths"], self.lead_width
        )
        tails = flatten(runs["tails"])[0].tobytes()
        lengths = fields["lengths"].tolist()
        return (
            string_merge.front_decode(tails, lengths, fields["lcps"].tolist()),
            fields,
        )

    def _repeated_leads(
        self, merged: dict[str, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest and longest lead among windows seen in an earlier document.

        The longest is -1 if no window matches. All windows of a suffix overlap, so those between
        the two cover no additional bytes.
        """
        leads = merged["leads"]
        lead_lengths = merged["lead_lengths"]
        doc_ids = merged["doc_ids"]
        lead_order, _ = string_merge.sort_rows(leads, lead_lengths)
        lead_lcps = string_merge.lcp_array(leads[lead_order], lead_lengths[lead_order])
        lead_ranks = np.argsort(lead_order)
        shortest = np.full(len(leads), self.window)
        longest = np.full(len(leads), -1)
        for lead_length in range(self.window - self.anchor + 1):
            depth = self.window - lead_length
            candidates = np.flatnonzero(
                (lead_lengths >= lead_length) & (merged["lengths"] >= depth)
            )
            interval_ids = np.cumsum(merged["lcps"] < depth)[candidates]
            window_keys = (
                interval_ids << 32
                | np.cumsum(lead_lcps < lead_length)[lead_ranks[candidates]]
            )
            order = np.argsort(window_keys, kind="stable")
            candidates = candidates[order]
            is_first = run_start_mask(window_keys[order])
            min_doc_ids = np.minimum.reduceat(
                doc_ids[candidates], np.flatnonzero(is_first)
            )
            hits = candidates[
                doc_ids[candidates] > min_doc_ids[np.cumsum(is_first) - 1]
            ]
            shortest[hits], longest[hits] = (
                np.minimum(shortest[hits], lead_length),
                lead_length,
            )
        return shortest, longest

    def _spans(
        self, matches: np.ndarray, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the maximal spans to remove from a block."""
        is_duplicate = np.zeros(len(content), bool)
        is_confirmed = matches["like"] == CONFIRMED_MATCH
        confirmed = matches[is_confirmed]
        deferred = matches[~is_confirmed]
        is_duplicate[concat_ranges(confirmed["first"], confirmed["count"])] = True
        targets, sources = (
            concat_ranges(deferred[field], deferred["count"])
            for field in ("first", "like")
        )
        # A canonical suffix may itself be deduplicated at any hop, so resolve one link per hop.
        for _ in range(self.tally.routes.hops):
            is_duplicate[targets] = is_duplicate[sources]

        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = edges[::2]
        ends = edges[1::2] - 1 + self.window
        is_span_start = run_start_mask(np.searchsorted(offsets, starts, "right"))
        is_span_start[1:] |= starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        if self.whole_characters:
            is_continuation = np.append(content & 0xC0 == 0x80, np.zeros(3, bool))
            for _ in range(3):
                starts = starts + is_continuation[starts]
                ends = ends - is_continuation[ends]
        return starts[starts < ends], ends[starts < ends]


def _build_match_records(
    starts: np.ndarray, counts: np.ndarray, refs: np.ndarray | int
) -> np.ndarray:
    matches = np.empty(len(starts), MATCH_DTYPE)
    matches["first"], matches["count"], matches["like"] = starts, counts, refs
    return matches
