"""Scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989), vectorised across sequences."""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pricesift.llm.rows import block_bounds

# Training stores every time step for the backward pass, so its batches are capped in tokens. Scoring stores only the latest.
_TOKENS_AT_ONCE = 2**19
_SEQUENCES_PER_BATCH = 2**10
# Time steps are processed in chunks of this many tokens, so that their beliefs (forward probabilities) fit in the CPU cache.
_TOKENS_PER_RUN = 2**12
# Orders of magnitude a belief may shrink before it is rescaled. Doubles underflow at about 1e-308.
_UNDERFLOW_HEADROOM_DIGITS = 200


class Markov(NamedTuple):
    """Start, transition and emission probabilities or counts, with one column per state.

    ``transition`` has one row per source state, and ``emission`` has one row per symbol.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def of_rows(cls, rows: np.ndarray) -> "Markov":
        """Split a matrix with the layout of ``np.vstack(model)`` into start, transition and emission views."""
        num_states = rows.shape[1]
        return cls(rows[0], rows[1 : num_states + 1], rows[num_states + 1 :])


class Sequences(NamedTuple):
    """Non-empty sequences stored as slices of a shared ``symbols`` array."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def stretch(self, offset: int, span: int) -> "Sequences":
        """Slice up to ``span`` symbols from each sequence at ``offset``, dropping sequences that are too short."""
        has_symbols = self.lengths > offset
        return Sequences(
            self.symbols,
            self.starts[has_symbols] + offset,
            (self.lengths[has_symbols] - offset).clip(max=span),
        )

    def groups(self, sizes: np.ndarray, group_size: int) -> Iterator[np.ndarray]:
        """Yield the indices of sequences of similar length, longest first, to process as one batch."""
        order = np.argsort(-self.lengths, kind="stable")
        return (
            order[start:end] for start, end in block_bounds(sizes[order], group_size)
        )


class _StepChunk(NamedTuple):
    """Time steps starting at ``first``, indexed by (step, sequence). Sequences that end early repeat their last symbol."""

    first: int
    symbols: np.ndarray
    beliefs: np.ndarray


class _ForwardResult(NamedTuple):
    """The number of active sequences per step (``running``), and each sequence's log10 likelihood and ``last`` belief."""

    running: list[int]
    likelihoods: np.ndarray
    last: np.ndarray
    runs: list[_StepChunk]


class _ForwardPass:
    """The forward algorithm. Work that does not depend on the previous time step is vectorised over a chunk of steps.

    One step shrinks a belief by at most the smallest transition probability times the smallest symbol probability.
    Beliefs are therefore normalised only as often as that bound requires, and at the end of each sequence.
    """

    def __init__(self, model: Markov):
        self._model = model
        self._ones = np.ones(len(model.start))
        min_step_prob = model.transition.min() * (model.emission @ self._ones).min()
        self._scaling_interval = (
            max(1, int(_UNDERFLOW_HEADROOM_DIGITS / max(1, -math.log10(min_step_prob))))
            if min_step_prob > 0
            else 1
        )

    def sweep(
        self,
        sequences: Sequences,
        group: np.ndarray | slice,
        initial_probs: np.ndarray,
        kept: np.ndarray | None = None,
    ) -> _ForwardResult:
        """Run the forward pass on a group sorted longest first, starting from the state distribution ``initial_probs``.

        Step chunks are returned only if ``kept``, an output buffer for their beliefs, is provided.
        """
        (_, transition, emission), starts, lengths = (
            self._model,
            sequences.starts[group],
            sequences.lengths[group],
        )
        steps = np.arange(lengths[0])
        seq_indices = np.arange(len(lengths))
        ends = starts + lengths - 1
        active_counts = [*np.searchsorted(-lengths, -steps).tolist(), 0]
        log_likelihoods = np.zeros(len(seq_indices))
        predicted = np.broadcast_to(
            initial_probs, (len(seq_indices), len(transition))
        ).copy()
        final_beliefs = np.empty_like(predicted)
        chunks = []
        chunk_start = 0
        buffer_offset = 0
        while num_active := active_counts[chunk_start]:
            chunk_steps = steps[
                chunk_start : chunk_start + max(1, _TOKENS_PER_RUN // num_active), None
            ]
            symbols = sequences.symbols.take(
                np.minimum(starts[:num_active] + chunk_steps, ends[:num_active])
            )
            predicted = predicted[:num_active]
            out = (
                None
                if kept is None
                else kept[
                    buffer_offset : (buffer_offset := buffer_offset + symbols.size)
                ]
            )
            # In the default mode, NumPy would write to a temporary copy of the output buffer first.
            beliefs = emission.take(
                symbols.ravel(), axis=0, out=out, mode="clip"
            ).reshape(*symbols.shape, -1)
            for step, belief in enumerate(beliefs, chunk_start):
                belief *= predicted
                if not step % self._scaling_interval:
                    scale = belief @ self._ones
                    belief *= 1 / scale[:, None]
                    log_likelihoods[: active_counts[step]] += np.log10(
                        scale[: active_counts[step]]
                    )
                belief.dot(transition, predicted)
            if (
                num_remaining := active_counts[chunk_start + len(chunk_steps)]
            ) < num_active:
                final_beliefs[num_remaining:num_active] = beliefs[
                    lengths[num_remaining:num_active] - (chunk_start + 1),
                    seq_indices[num_remaining:num_active],
                ]
            if kept is not None:
                chunks.append(_StepChunk(chunk_start, symbols, beliefs))
            chunk_start += len(chunk_steps)
        scale = final_beliefs @ self._ones
        return _ForwardResult(
            active_counts,
            log_likelihoods + np.log10(scale),
            final_beliefs / scale[:, None],
            chunks,
        )


def log10_likelihoods(model: Markov, sequences: Sequences) -> np.ndarray:
    """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
    forward = _ForwardPass(model)
    log_likelihoods = np.zeros(len(sequences.lengths))
    for group in sequences.groups(
        np.ones_like(sequences.lengths), _SEQUENCES_PER_BATCH
    ):
        log_likelihoods[group] = forward.sweep(
            sequences, group, model.start
        ).likelihoods
    return log_likelihoods


class ExpectationStep:
    """The Baum-Welch E-step, which accumulates expected start, transition and emission counts.

    Beliefs are checkpointed every ``span`` symbols, and the steps in between are recomputed for the backward pass. This
    bounds memory for sequences of any length without affecting ``counts``, whose rows must be contiguous.
    """

    def __init__(self, counts: Markov, model: Markov, span: int):
        if not counts.emission.flags.c_contiguous:
            raise ValueError("The counts of a symbol must lie side by side.")
        self._counts = counts
        self._model = model
        self._span = min(span, _TOKENS_AT_ONCE)
        self._forward = _ForwardPass(model)
        num_states = len(model.start)
        # The n-th longest sequence pads at most 1/n of a chunk, so total padding is bounded by a harmonic sum of chunks.
        padding = _TOKENS_PER_RUN * _TOKENS_PER_RUN.bit_length()
        # Reuse buffers across groups, since allocating new ones would cost as much as the arithmetic.
        self._beliefs = np.empty((_TOKENS_AT_ONCE + self._span + padding, num_states))
        self._surprises, self._smoothed = np.empty((2, _TOKENS_PER_RUN, num_states))
        # Scatter-add cost scales with the number of elements, so pack two states into each complex element when possible.
        self._cell = np.float64 if num_states % 2 else np.complex128
        self._columns = list(counts.emission.view(self._cell).T)

    def _backward(
        self, forward_result: _ForwardResult, after: np.ndarray
    ) -> np.ndarray:
        """Accumulate expected counts for ``forward_result``, and return the smoothed posteriors of its first step.

        ``after`` holds the posteriors of the step following the last one. The ratio of the next step's posterior to its
        prediction carries all the information from later symbols, so emissions are not looked up again and scaling
        factors cancel out. Padded steps have zero posteriors throughout, so they add nothing to the counts.
        """
        (active_counts, _, final_beliefs, chunks), transition = (
            forward_result,
            self._model.transition,
        )
        transition_t = transition.T.copy()
        continuing_beliefs = final_beliefs[: len(after)]
        ratio = after / (continuing_beliefs @ transition)
        transition_weights = continuing_beliefs.T @ ratio
        boundary_posteriors = np.zeros_like(final_beliefs)
        continuing_beliefs *= ratio @ transition_t
        for chunk_start, symbols, beliefs in reversed(chunks):
            flat_beliefs, posterior = (
                beliefs.reshape(symbols.size, -1),
                boundary_posteriors[: active_counts[chunk_start]],
            )
            ratios, smoothed = (
                flat_beliefs.dot(transition, self._surprises[: len(flat_beliefs)]),
                self._smoothed[: len(flat_beliefs)],
            )
            reversed_views = (
                array.reshape(beliefs.shape)[::-1]
                for array in (flat_beliefs, ratios, smoothed)
            )
            for step, belief, ratio, posterior_out in zip(
                reversed(range(chunk_start, chunk_start + len(beliefs))),
                *reversed_views,
            ):
                posterior = np.divide(posterior, ratio, ratio).dot(
                    transition_t, posterior_out
                )
                posterior *= belief
                if active_counts[step + 1] < active_counts[step]:
                    ending_seqs = slice(active_counts[step + 1], active_counts[step])
                    posterior[ending_seqs] = final_beliefs[ending_seqs]
            boundary_posteriors[: len(posterior)] = posterior
            transition_weights += flat_beliefs.T.dot(ratios)
            rows = symbols.ravel().astype(np.intp)
            for column, increments in zip(self._columns, smoothed.view(self._cell).T):
                np.add.at(column, rows, increments)
        self._counts.transition[:] += transition_weights * transition
        return boundary_posteriors

    def add(self, sequences: Sequences) -> float:
        """Accumulate expected counts for ``sequences``, and return their total log10 likelihood."""
        model = self._model
        order = np.argsort(-sequences.lengths, kind="stable")
        sorted_seqs = sequences._replace(
            starts=sequences.starts[order], lengths=sequences.lengths[order]
        )
        segments = [
            sorted_seqs.stretch(offset, self._span)
            for offset in range(0, sorted_seqs.lengths[0], self._span)
        ]
        checkpoints = [model.start[None].repeat(len(order), axis=0)]
        for segment, next_segment in pairwise(segments):
            continuing_seqs = slice(len(next_segment.lengths))
            checkpoints.append(
                self._forward.sweep(
                    segment, continuing_seqs, checkpoints[-1][continuing_seqs]
                ).last
                @ model.transition
            )

        log_likelihood = 0.0
        start_posteriors = np.empty((0, len(model.start)))
        for segment, initial_probs in zip(reversed(segments), reversed(checkpoints)):
            next_posteriors = start_posteriors
            start_posteriors = np.empty_like(initial_probs)
            # Clamp very short sequences to a minimum size, so that one time step of a group always fits in a chunk.
            sizes = segment.lengths.clip(min=_TOKENS_AT_ONCE // _TOKENS_PER_RUN)
            for group in (
                slice(*bounds) for bounds in block_bounds(sizes, _TOKENS_AT_ONCE)
            ):
                forward_result = self._forward.sweep(
                    segment, group, initial_probs[group], self._beliefs
                )
                start_posteriors[group] = self._backward(
                    forward_result, next_posteriors[group]
                )
                log_likelihood += forward_result.likelihoods.sum()
        self._counts.start[:] += start_posteriors.sum(axis=0)
        return log_likelihood
