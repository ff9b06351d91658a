"""Token ids of whole texts through a table of their distinct chunks.

Where no token can span two chunks of a text, each distinct chunk needs to be
segmented only once.  Its ids are then joined back at every place it stands.
Ids are kept as little-endian unsigned 32-bit integers, four bytes a token.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Callable

import sentencepiece
from tokenizers import Tokenizer

#: Chunks a table remembers before it starts afresh, and the longest chunk it keeps; both bound a worker's memory.
REMEMBERED, LONGEST = 800_000, 64


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ChunkTable(dict):
    """Ids of each chunk, segmented once while the chunk is remembered."""

    def __init__(self, segment: Callable[[str | bytes], bytes]):
        super().__init__()
        self.segment = segment

    def __missing__(self, chunk: str | bytes) -> bytes:
        ids = self.segment(chunk)
        if len(chunk) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = ids
        return ids

    def join(self, chunks: list) -> bytes:
        return b"".join(map(self.__getitem__, chunks))


load_tokenizer = functools.cache(Tokenizer.from_file)


def word_tokenizer(path: str) -> Callable[[str | None], bytes]:
    """Encoder for a tokenizer file whose tokens never span white space and which drops it.

    The chunks it knows go with it, so a task that makes its own leaves no memory behind.
    """
    tokenizer = load_tokenizer(path)
    pieces = ChunkTable(lambda piece: id_bytes([token.id for token in tokenizer.model.tokenize(piece)]))
    special = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or r"(?!)")

    def parts_of(text: str) -> list[str]:
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    # Most words are ASCII letters and marks.  Where the tokenizer lower-cases and splits those at the border
    # of letters and marks, as this sample shows, that can be done at once.
    plain = re.compile(r"[A-Za-z!-&(-/:;=>?@\[-`{-~]+" if parts_of("(Ab-C)._*") == ["(", "ab", "-", "c", ")._*"] else r"(?!)").fullmatch
    runs = re.compile("[a-z]+|[^a-z]+").findall

    def segment(word: bytes) -> bytes:
        text = word.decode()
        if plain(text):
            return pieces.join(runs(text.lower()))
        if special.search(text):
            return id_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
        return pieces.join(parts_of(text))

    words = ChunkTable(segment)
    return lambda text: words.join((text or "").encode().split())


@functools.cache
def marked_word_tokenizer(path: str) -> tuple[Callable[[str | None], bytes], sentencepiece.SentencePieceProcessor]:
    """Encoder for a SentencePiece model whose pieces hold white-space markers at their start only; and its processor.

    Raises ValueError for a model with pieces that go on beyond a marker.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    marker = "▁"
    if any(re.search(f"[^{marker}]{marker}", model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError(f"{path} has pieces that cross white space")
    lone = model.piece_to_id(marker)
    # The model puts a marker before every text, which stands for the chunk's own first one.
    chunks = ChunkTable(lambda chunk: id_bytes(model.encode(chunk[1:]) if len(chunk) > 1 else [lone]))
    split = re.compile(" +[^ ]*").findall
    begin, end = id_bytes([model.bos_id()]), id_bytes([model.eos_id()])

    def encode(text: str | None) -> bytes:
        return begin + (chunks.join(split(" " + text.replace(marker, " "))) if text else b"") + end

    return encode, model
