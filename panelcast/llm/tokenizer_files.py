"""Load tokenizers from vocabulary files as functions that map a text to its token spans."""

import base64
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np

# The standard byte-level BPE pre-tokenization pattern. Whitespace runs are matched in blocks of 64,
# which is equivalent but avoids a regex stack overflow on millions of whitespace characters.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{64})*\s+(?!\S)|\s+"""

# Maps a text to the ascending start and end offsets of its tokens, in code points.
Encoder = Callable[[str], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TokenizerFile:
    """A ``.tiktoken`` rank file, a ``tokenizers`` ``.json`` or a SentencePiece ``.model``.

    Stores the file contents (about 1 MB) so that executors do not need access to the path. A token
    that covers only some bytes of a character spans that whole character. Special tokens are never
    added, and special token strings in the input are encoded as ordinary text.
    """

    suffix: str
    content: bytes
    split_pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, path: str | Path, split_pattern: str = SPLIT_PATTERN
    ) -> "TokenizerFile":
        """Load a local file. Only rank files use ``split_pattern``; the others define their own."""
        path = Path(path)
        if path.suffix not in LOADERS:
            raise ValueError(
                f"A tokenizer's file name must end in one of {', '.join(LOADERS)}."
            )
        return cls(path.suffix, path.read_bytes(), split_pattern)

    def encoder(self) -> Encoder:
        return LOADERS[self.suffix](self)


def _load_tiktoken(file: TokenizerFile) -> Encoder:
    import tiktoken

    lines = map(bytes.split, file.content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=file.split_pattern, mergeable_ranks=ranks, special_tokens={}
    )
    # For each token: how many characters start in it, and whether it starts mid-character.
    char_counts, starts_mid_char = np.zeros((2, max(ranks.values()) + 1), np.int32)
    continuation_bytes = bytes(range(0x80, 0xC0))
    for token, rank in ranks.items():
        char_counts[rank] = len(token.translate(None, continuation_bytes))
        starts_mid_char[rank] = b"\x80" <= token < b"\xc0"

    def encode_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
        tokens = encoding.encode_to_numpy(text, disallowed_special=())
        ends = np.cumsum(char_counts[tokens])
        return ends - char_counts[tokens] - starts_mid_char[tokens], ends

    return encode_spans


def _load_json(file: TokenizerFile) -> Encoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: _offsets_to_spans(
        tokenizer.encode(text, add_special_tokens=False).offsets
    )


def _load_sentencepiece(file: TokenizerFile) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=file.content)
    return lambda text: _offsets_to_spans(
        processor.encode_as_offset_mapping(text)["offsets"]
    )


def _offsets_to_spans(offsets: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Convert offset pairs to arrays of starts and ends.

    Zero-width tokens, such as a character's leading bytes, are assigned to the next character.
    """
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    return starts, np.maximum(ends, starts + 1)


# Loaders import lazily, so only the library for the format in use has to be installed.
LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_json,
    ".model": _load_sentencepiece,
}
