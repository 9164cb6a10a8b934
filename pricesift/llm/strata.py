"""Build the posting lists for one shard of a length-stratified index, and run top-k queries against them.

Documents in a shard are numbered in order of length normaliser, and those with the same normaliser form a stratum.
A posting list is a sequence of runs, each holding the documents of one stratum with the same term frequency. These
all have the same impact score, so it is stored once per run. A stratum's first run is an upper bound for the rest.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricesift.llm.shard_search import flat

# One posting list per row. A single metadata row with a null term holds the stratum ``sizes`` and shard ``doc_ids``.
SHARD_SCHEMA = (
    "shard int, term string, df bigint, top_impact int, strata array<int>, impacts array<int>, sizes array<int>,"
    " docs array<int>, doc_ids array<bigint>"
)


def _build_list_array(
    starts: np.ndarray, values: np.ndarray, dtype: type = np.int32
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)), values.astype(dtype)
    )


def _find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(
        np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))
    )


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - (sizes.cumsum() - sizes), sizes) + np.arange(sizes.sum())


def _find_stratum_starts(normalisers: np.ndarray, max_stratum_size: int) -> np.ndarray:
    """Return the indices where the normaliser changes or a stratum is full. Each split gets its own score bound."""
    return np.flatnonzero(
        (np.arange(len(normalisers)) - normalisers.searchsorted(normalisers))
        % max_stratum_size
        == 0
    )


def index_shard(
    documents: pa.Table, saturation: int, max_stratum_size: int
) -> pa.Table:
    """Build a shard's rows from each document's ``doc_id``, ``normaliser``, space-separated ``terms`` and ``tfs``."""
    documents = documents.sort_by(
        [("normaliser", "ascending"), ("doc_id", "ascending")]
    )
    normalisers = documents["normaliser"].to_numpy()
    stratum_starts = _find_stratum_starts(normalisers, max_stratum_size)
    stratum_sizes = np.diff(stratum_starts, append=len(documents))

    encoded_terms = (
        pc.split_pattern(documents["terms"].combine_chunks(), " ")
        .flatten()
        .dictionary_encode()
    )
    terms, tfs = encoded_terms.indices.to_numpy(), flat(documents["tfs"])
    docs = np.arange(len(documents), dtype=np.int32).repeat(
        pc.list_value_length(documents["tfs"]).to_numpy()
    )
    strata = np.arange(len(stratum_starts), dtype=np.int32).repeat(stratum_sizes)[docs]
    order = np.lexsort((-tfs, strata, terms))
    run_starts = _find_run_starts(terms[order], strata[order], tfs[order])
    terms, strata, tfs = (column[order[run_starts]] for column in (terms, strata, tfs))

    unique_keys, key_indices = np.unique(
        strata.astype(np.int64) << 32 | tfs, return_inverse=True
    )
    stratum, tf = np.divmod(unique_keys, 2**32)
    impacts = (
        10**9 * tf // (1000 * tf + saturation * normalisers[stratum_starts][stratum])
    ).astype(np.int32)[key_indices]

    term_starts = _find_run_starts(terms)
    postings = {
        "term": encoded_terms.dictionary,
        "df": np.diff(run_starts[term_starts], append=len(docs)),
        "top_impact": np.maximum.reduceat(impacts, term_starts),
        "strata": _build_list_array(term_starts, strata),
        "impacts": _build_list_array(term_starts, impacts),
        "sizes": _build_list_array(term_starts, np.diff(run_starts, append=len(docs))),
        "docs": _build_list_array(run_starts[term_starts], docs[order]),
    }
    metadata = {
        "sizes": _build_list_array(0, stratum_sizes),
        "doc_ids": _build_list_array(0, documents["doc_id"].to_numpy(), np.int64),
    }
    rows = pa.concat_tables(
        [pa.table(postings), pa.table(metadata)], promote_options="default"
    )
    return rows.add_column(0, "shard", pa.repeat(documents["shard"][0], len(rows)))


class _Ranges(NamedTuple):
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray) -> "_Ranges":
        return cls(sizes.cumsum() - sizes, sizes)

    def within(self, indices: np.ndarray) -> np.ndarray:
        return _expand_ranges(self.starts[indices], self.sizes[indices])


class StratifiedShard:
    """A searchable in-memory shard. ``read`` counts the postings scanned across all queries."""

    def __init__(self, rows: pa.Table):
        metadata = rows.filter(rows["term"].is_null())
        posting_lists = rows.filter(rows["term"].is_valid())
        self.terms = posting_lists["term"].combine_chunks()
        self._doc_ids = flat(metadata["doc_ids"])
        self.read = 0
        self._strata, self._impacts, self._docs = (
            flat(posting_lists[name]) for name in ("strata", "impacts", "docs")
        )
        self._members = _Ranges.of(flat(metadata["sizes"]))
        self._postings = _Ranges.of(flat(posting_lists["sizes"]))
        self._runs = _Ranges.of(pc.list_value_length(posting_lists["sizes"]).to_numpy())
        self._leads_stratum = np.diff(self._strata, prepend=-1) != 0
        self._leads_stratum[self._runs.starts] = True

    def best(
        self,
        term_indices: np.ndarray,
        weights: np.ndarray,
        min_score: int,
        results: int,
    ) -> np.ndarray:
        """Return the ids and scores of the top ``results`` documents scoring at least ``min_score``.

        ``term_indices`` are positions in ``self.terms``, weighted by ``weights``. Strata are scanned by descending
        upper bound, doubling the batch size each time, until the bounds fall below the k-th best score.
        """
        runs = self._runs.within(term_indices)
        run_scores = self._impacts[runs] * weights.repeat(
            self._runs.sizes[term_indices]
        )
        strata = self._strata[runs]
        bounds = np.zeros(len(self._members.sizes), np.int64)
        is_first_run = self._leads_stratum[runs]
        np.add.at(bounds, strata[is_first_run], run_scores[is_first_run])
        order = np.argsort(-bounds)
        stratum_ranks = np.argsort(order)[strata]
        bounds = bounds[order]

        scores = np.zeros(len(self._doc_ids), np.int64)
        top_docs = np.empty(0, np.int64)
        start = 0
        while (
            end := start + np.count_nonzero(bounds[start : 2 * start + 1] >= min_score)
        ) > start:
            batch = np.flatnonzero((stratum_ranks >= start) & (stratum_ranks < end))
            postings = self._postings.within(runs[batch])
            np.add.at(
                scores,
                self._docs[postings],
                run_scores[batch].repeat(self._postings.sizes[runs[batch]]),
            )
            candidates = self._members.within(order[start:end])
            top_docs = np.append(top_docs, candidates[scores[candidates] >= min_score])
            top_docs = top_docs[
                np.lexsort((self._doc_ids[top_docs], -scores[top_docs]))[:results]
            ]
            min_score = scores[top_docs[-1]] if len(top_docs) == results else min_score
            self.read, start = self.read + len(postings), end
        return np.stack([self._doc_ids[top_docs], scores[top_docs]])


def search_shard(results: int, shard: pa.Table, visits: pa.Table) -> np.ndarray:
    """Return query ids, document ids and positive scores for queries with ``terms``, ``weights`` and a ``floor``."""
    index = StratifiedShard(shard)
    query_terms = visits["terms"].combine_chunks()
    offsets = query_terms.value_lengths().to_numpy().cumsum()[:-1]
    indices_by_query = np.split(
        pc.index_in(query_terms.flatten(), index.terms).fill_null(-1).to_numpy(),
        offsets,
    )
    columns = (
        visits["query_id"].to_numpy(),
        indices_by_query,
        np.split(flat(visits["weights"]), offsets),
        visits["floor"],
    )
    matches = []
    for query_id, term_indices, weights, min_score in zip(*columns):
        top_docs = index.best(
            term_indices[term_indices >= 0],
            weights[term_indices >= 0],
            max(min_score.as_py(), 1),
            results,
        )
        matches.append(np.insert(top_docs, 0, query_id, axis=0))
    return np.hstack(matches)
