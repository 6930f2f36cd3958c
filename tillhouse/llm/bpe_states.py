"""A byte-level BPE tokenizer as a deterministic transducer that maps a state and a byte to a state and a token count.

Tokenisation has three stages, each of which needs only bounded state: matching added tokens, pre-tokenising text into
pieces, and applying BPE merges within each piece. A transducer state combines the state of all three. A token is
counted as soon as it is guaranteed to exist, even if its identity is not yet known.
"""

import json
from functools import lru_cache

from tokenizers import pre_tokenizers

# End-of-text sentinel. This byte never occurs in valid UTF-8.
END = 0xFF

LETTER = "letter"
NUMBER = "number"
OTHER = "other"
BLANK = "blank"
# Suffixes that the byte-level split pattern treats as separate pieces.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# A candidate start position for the piece's last token: (bytes since that position, preceding token, number of tokens
# before that position that have not been emitted).
TokenPrefix = tuple[bytes, bytes, int]
# (bytes of a partial character or added token, characters not yet assigned to a piece, piece kind, candidate prefixes)
State = tuple[bytes, str, str | None, tuple[TokenPrefix, ...]]

_NEW_PIECE = ((b"", b"", 0),)
START_STATE: State = (b"", "", None, _NEW_PIECE)


class TokenizerRules:
    """Computes individual state transitions from a tokenizer definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        merges = [
            (_token_to_bytes(left), _token_to_bytes(right)) for left, right in pairs
        ]
        self._made_from = {
            left + right: (rank, left, right)
            for rank, (left, right) in enumerate(merges)
        }
        self._prefixes = {
            token[:end] for token in self._made_from for end in range(1, len(token))
        }
        self._added = {token["content"].encode() for token in config["added_tokens"]}
        self._added_prefixes = {
            token[:end] for token in self._added for end in range(1, len(token))
        }
        if len(self._made_from) < len(merges) or any(
            a in b for a in self._added for b in self._added if a != b
        ):
            raise ValueError(
                "Each token must come from one merge, and no added token may contain another"
            )

    def step(self, state: State, byte: int) -> tuple[State, int]:
        """Consume one byte or `END`, and return the next state and the number of tokens emitted."""
        buffer, pending_chars, kind, candidates = state
        if byte == END:
            return START_STATE, self._finish(
                pending_chars + buffer.decode(errors="ignore"), kind, candidates
            )
        buffer += bytes([byte])
        while buffer and buffer not in self._added_prefixes:
            if buffer in self._added:
                return START_STATE, self._finish(pending_chars, kind, candidates) + 1
            char_width = 1 + sum(
                buffer[0] >= lead_byte for lead_byte in (0xC0, 0xE0, 0xF0)
            )
            if len(buffer) < char_width:
                break
            pending_chars, buffer = (
                pending_chars + buffer[:char_width].decode(errors="ignore"),
                buffer[char_width:],
            )
        pending_chars, kind, candidates, emitted = self._settle(
            pending_chars, kind, candidates, at_end=False
        )
        return (buffer, pending_chars, kind, candidates), emitted

    def _finish(
        self, pending_chars: str, kind: str | None, candidates: tuple[TokenPrefix, ...]
    ) -> int:
        _, _, candidates, emitted = self._settle(
            pending_chars, kind, candidates, at_end=True
        )
        return emitted + candidates[-1][2]

    def _settle(
        self,
        pending_chars: str,
        kind: str | None,
        candidates: tuple[TokenPrefix, ...],
        at_end: bool,
    ):
        """Assign pending characters to pieces until more lookahead is needed."""
        emitted = 0
        while pending_chars and (
            decision := _decide_split(pending_chars, kind, at_end)
        ):
            char_count, starts_piece, kind = decision
            if starts_piece:
                emitted = emitted + candidates[-1][2]
                candidates = _NEW_PIECE
            for byte in pending_chars[:char_count].encode():
                candidates, confirmed = self._extend(candidates, bytes([byte]))
                emitted += confirmed
            pending_chars = pending_chars[char_count:]
        # Pending characters start a new piece unless they continue whitespace. Flushing early reduces the state count.
        if kind is None or (pending_chars and kind != BLANK):
            emitted = emitted + candidates[-1][2]
            candidates = _NEW_PIECE
            kind = None
        return pending_chars, kind, candidates, emitted

    def _extend(
        self, candidates: tuple[TokenPrefix, ...], byte: bytes
    ) -> tuple[tuple[TokenPrefix, ...], int]:
        """Append a byte to a piece. Exactly one candidate then forms a token that can follow its preceding token."""
        extended = [
            (prefix + byte, prev_token, count)
            for prefix, prev_token, count in candidates
        ]
        matches = (
            candidate for candidate in extended if candidate[0] in self._made_from
        )
        last_token, _, count = next(
            (match for match in matches if self._can_follow(match[1], match[0])),
            extended[-1],
        )
        active = [
            candidate for candidate in extended if candidate[0] in self._prefixes
        ] + [(b"", last_token, count + 1)]
        confirmed = min(count for _, _, count in active)
        return (
            tuple(
                (prefix, prev_token, count - confirmed)
                for prefix, prev_token, count in active
            ),
            confirmed,
        )

    def _can_follow(self, left: bytes, right: bytes) -> bool:
        """Check that no merge across the token boundary takes priority, by undoing both tokens' merges in reverse."""
        no_merge = (-1, b"", b"")
        rank_limit = len(self._made_from)
        while left and right:
            rank, merge_left, _ = self._made_from.get(left + right, no_merge)
            if merge_left == left and rank < rank_limit:
                return False
            left_rank, _, left_suffix = self._made_from.get(left, no_merge)
            right_rank, right_prefix, _ = self._made_from.get(right, no_merge)
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            else:
                rank_limit, right = right_rank + 1, right_prefix
        return True


def _decide_split(
    pending_chars: str, kind: str | None, at_end: bool
) -> tuple[int, bool, str | None] | None:
    """Return (character count, whether a piece starts, kind that may continue it), or None if more input is needed."""
    first_kind = _classify_character(pending_chars[0])
    if first_kind == BLANK:
        if len(pending_chars) == 1 and not at_end:
            return None
        if len(pending_chars) > 1 and _classify_character(pending_chars[1]) != BLANK:
            # The last character of a whitespace run joins the next piece if it is a space, or else forms its own.
            return (
                1,
                True,
                (
                    _classify_character(pending_chars[1])
                    if pending_chars[0] == " "
                    else None
                ),
            )
    elif pending_chars[0] == "'" and kind != OTHER:
        for contraction in CONTRACTIONS:
            if pending_chars.startswith(contraction):
                return len(contraction), True, None
            if contraction.startswith(pending_chars) and not at_end:
                return None
    return 1, first_kind != kind, first_kind


@lru_cache(maxsize=2**16)
def _classify_character(character: str) -> str:
    """Classify a character with the `tokenizers` pre-tokenizer, whose Unicode tables may differ from Python's."""
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {LETTER: "a", NUMBER: "1", OTHER: "!"}
    return next(
        (
            kind
            for kind, sample in samples.items()
            if len(split(sample + character)) == 1
        ),
        BLANK,
    )


# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_UNPRINTABLE = dict(
    enumerate([*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD], start=0x100)
)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNPRINTABLE).encode("latin-1")
