"""Random-walk embedding of edit distance into Hamming space (Chakraborty, Goldenberg and Koucky).

At each step a walk emits the current character. A random bit, determined by the step and that
character, then decides whether it advances. All texts use the same random bits, so after an edit
the walks of two texts diverge only until they realign, and match from there on.
"""

import numpy as np
import pyarrow as pa

from tillbook.llm.words import code_points, mix64

# The random bits repeat every _PERIOD steps, and are shared by characters with the same low byte.
_PERIOD = 512
_CLASSES = 256
_CONTEXT = 3
_CELLS_PER_BATCH = 2**16
_MAX_WALK_LENGTH = 2**40
# Ukkonen is faster than Myers up to _FEW_EDITS edits, plus one per _CHARS_PER_DIAGONAL characters.
_FEW_EDITS, _CHARS_PER_DIAGONAL = 16, 400
_COLUMNS_PER_CHECK = 64


class EditEmbedding:
    """Embeds texts with ``walks`` random walks, sampling four bits at ``samples`` steps of each."""

    def __init__(self, walks: int, samples: int, seed: int):
        self.walks, self.samples = walks, samples
        advance_seed, step_seed = mix64(np.array([2 * seed, 2 * seed + 1]))
        draws = mix64(
            np.arange(walks * _PERIOD * _CLASSES, dtype=np.uint64) + advance_seed
        )
        self.moves_on = (
            (draws & np.uint64(1)).astype(bool).reshape(walks, _PERIOD, _CLASSES)
        )
        self._candidates = _candidate_steps(walks * samples, step_seed).reshape(
            walks, samples, -1
        )

        # A state is the (walk, step) index times _CLASSES. Adding a character's class gives the
        # index of its run length (the steps spent on it) and of the next state.
        run_lengths = np.ones(self.moves_on.shape, np.uint8)
        pending, lookahead = ~self.moves_on, 0
        while pending.any():
            run_lengths += pending
            lookahead += 1
            pending &= ~np.roll(self.moves_on, -lookahead, axis=1)
        walk, step, _ = np.indices(run_lengths.shape, sparse=True)
        next_states = (walk * _PERIOD + (step + run_lengths) % _PERIOD) * _CLASSES
        self._stays = run_lengths.ravel()
        self._next = next_states.astype(np.int32).ravel()

    def sample(self, texts: pa.Array) -> np.ndarray:
        """Return ``walks * samples`` 4-bit values per non-null text; all zeros for an empty text.

        Each sampled step is uniform over the whole walk, and two walks sample the same step unless
        the longer walk's sample is past the end of the shorter one. Samples therefore differ about
        as often as the embeddings do, regardless of length. Each value hashes the character with
        the two preceding ones, since unrelated texts often match on a single character.
        """
        chars, offsets = code_points(texts)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        ends = offsets[non_empty + 1]
        result = np.zeros((len(texts), self.walks, self.samples), np.uint8)
        for walk, run_lengths in enumerate(self.stays(chars, offsets).T):
            run_ends = np.cumsum(run_lengths, dtype=np.int64)
            first_step = run_ends[starts] - run_lengths[starts]
            steps = self.sampled_steps(walk, run_ends[ends - 1] - first_step)
            positions = np.searchsorted(run_ends, first_step[:, None] + steps, "right")
            ngrams = np.zeros(positions.shape, np.uint64)
            for lag in range(_CONTEXT):
                ngrams = (
                    ngrams << 21 | chars[np.maximum(positions - lag, starts[:, None])]
                )
            salts = mix64(steps * self.samples + np.arange(self.samples))
            result[non_empty, walk] = mix64(ngrams + salts) >> 60
        return result.reshape(len(texts), self.walks * self.samples)

    def sampled_steps(self, walk: int, lengths: np.ndarray) -> np.ndarray:
        """Return the sampled step indices, one row per walk length."""
        return np.column_stack(
            [
                steps[np.searchsorted(steps, lengths) - 1]
                for steps in self._candidates[walk]
            ]
        )

    def stays(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the run-length encoded embedding: the steps each walk spends on each character.

        Vectorized across texts, which are sorted longest first and read in batches of characters.
        """
        classes = chars.astype(np.uint8)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths)
        starts, lengths = offsets[order], lengths[order]
        states = np.tile(
            np.arange(self.walks, dtype=np.int32) * _PERIOD * _CLASSES, len(order)
        )
        run_lengths = np.empty((len(chars), self.walks), np.uint8)
        runs_by_char = run_lengths.view(f"V{self.walks}")[:, 0]
        processed = 0
        while n_active := np.count_nonzero(lengths > processed):
            n_chars = min(
                lengths[n_active - 1] - processed, _CELLS_PER_BATCH // n_active + 1
            )
            positions = (
                starts[:n_active] + np.arange(processed, processed + n_chars)[:, None]
            )
            batch = np.repeat(classes[positions], self.walks, axis=1).astype(np.intp)
            states = states[: n_active * self.walks]
            for row in batch:
                row += states
                states = self._next[row]
            runs_by_char[positions] = self._stays.take(batch).view(runs_by_char.dtype)
            processed += n_chars
        return run_lengths


def _candidate_steps(samples: int, seed: np.uint64) -> np.ndarray:
    """Return, per sample, the ascending steps at which a size-1 reservoir sample is replaced."""
    columns = [np.zeros(samples)]
    while columns[-1].min() < _MAX_WALK_LENGTH:
        draws = mix64(
            np.arange(samples, dtype=np.uint64)
            + np.uint64(len(columns) * samples)
            + seed
        )
        uniform = ((draws >> np.uint64(11)) + 1) / 2**53
        columns.append(
            np.minimum(np.floor((columns[-1] + 1) / uniform), _MAX_WALK_LENGTH)
        )
    return np.column_stack(columns).astype(np.int64)


def edit_distance(first: str, second: str, max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_edits``."""
    if abs(len(second) - len(first)) > max_edits:
        return None
    cutoff = min(max_edits, _FEW_EDITS + len(first) // _CHARS_PER_DIAGONAL)
    distance = _ukkonen_distance(first, second, cutoff)
    return (
        _myers_distance(first, second, max_edits)
        if distance is None and cutoff < max_edits
        else distance
    )


def _myers_distance(first: str, second: str, max_edits: int) -> int | None:
    """Compute the bounded edit distance with the bit-parallel algorithm of Myers (1999).

    Each column of the DP table is stored as bit vectors of its positive and negative deltas.
    """
    for _ in range(2):
        prefix_length = _common_prefix_length(first, 0, second, 0)
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    shorter, longer = sorted((first, second), key=len)
    chars = np.frombuffer(longer.encode("utf-32-le"), "<u4")
    match_masks = {
        char: int.from_bytes(
            np.packbits(chars == ord(char), bitorder="little"), "little"
        )
        for char in set(shorter)
    }
    row_mask = (1 << len(longer)) - 1
    vert_pos, vert_neg = row_mask, 0
    distance = length_diff = len(longer) - len(shorter)
    for column, char in enumerate(shorter, 1):
        matches = match_masks[char]
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = (vert_neg | (row_mask ^ (diag_zero | vert_pos))) << 1 | 1
        vert_pos = (
            (vert_pos & diag_zero) << 1 | (row_mask ^ (diag_zero | horiz_pos))
        ) & row_mask
        vert_neg = horiz_pos & diag_zero & row_mask
        if column % _COLUMNS_PER_CHECK == 0 or column == len(shorter):
            # Values never decrease along the diagonal ending in the last cell, so we can exit early.
            mask = (1 << (column + length_diff)) - 1
            distance = (
                column + (vert_pos & mask).bit_count() - (vert_neg & mask).bit_count()
            )
            if distance > max_edits:
                break
    return distance if distance <= max_edits else None


def _ukkonen_distance(first: str, second: str, max_edits: int) -> int | None:
    """Compute the bounded edit distance with the diagonal algorithm of Ukkonen (1985).

    For each edit count, every diagonal is extended as far as the texts match, so similar texts of
    any length take few steps.
    """
    target_diagonal = len(second) - len(first)
    if abs(target_diagonal) > max_edits:
        return None
    frontier = {0: -1}
    for edits in range(max_edits + 1):
        remaining_edits = max_edits - edits
        min_diagonal = max(-edits, -len(first), target_diagonal - remaining_edits)
        max_diagonal = min(edits, len(second), target_diagonal + remaining_edits)
        previous, frontier = frontier, {}
        for diagonal in range(min_diagonal, max_diagonal + 1):
            replaced, deleted, inserted = (
                previous.get(diagonal + shift, -2) for shift in (0, 1, -1)
            )
            row = min(
                max(replaced + 1, deleted + 1, inserted),
                len(first),
                len(second) - diagonal,
            )
            frontier[diagonal] = row + _common_prefix_length(
                first, row, second, row + diagonal
            )
        if frontier.get(target_diagonal) == len(first):
            return edits
    return None


def _common_prefix_length(
    first: str, first_start: int, second: str, second_start: int
) -> int:
    max_length = min(len(first) - first_start, len(second) - second_start)
    length, stride = 0, 1
    while stride := min(stride, max_length - length):
        chunk = second[second_start + length : second_start + length + stride]
        if first.startswith(chunk, first_start + length):
            length, stride = length + stride, 2 * stride
        else:
            stride //= 2
    return length
