"""Byte-level BPE as a stream transducer with constant memory.

The encoder takes a text in pieces of any size and emits tokens as soon as no
later text can change them.

* White space after other characters always starts a new stretch of text that
  is split and merged on its own. So everything before the last such place is
  settled, and its stretches come from a cache or the tokenizer.
* A stretch that does not end (thousands of characters without white space) is
  settled where the splitting rule ended a part of it; inside one endless part,
  tokens are settled once `sufficient_lookahead` bytes follow them.

The decoder turns ids into bytes and bytes into text incrementally: a
character whose bytes are spread over several tokens appears when it is
complete, and invalid bytes become U+FFFD.
"""

from __future__ import annotations

import codecs
import functools
import json
import re
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchlens.llm.word_encoder import IdCache, byte_characters
from batchlens.llm.words import record_batch, small_batches

BLOCK = 1 << 16            # characters read, and ids decoded, at a time
LONGEST_STRETCH = 1 << 14  # characters without a settled end before the lookahead is used

# White space as Unicode defines it; Python's \s also holds four control characters.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_STRETCH = re.compile(f"{_SPACE}*{_OTHER}+|{_SPACE}+")


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Bytes after which no later text can change a token, from the merge list.

    Compare a text with the same text cut short, and apply the merges to both
    in order of rank. Right of the cut they differ. A merge of (a, b) across
    the boundary between the common and the differing part moves that boundary
    left by the length of a, and from then on every token that starts there
    begins with a. So the boundary moves along chains of merges of rising rank
    in which each right side begins with the left side of the one before; the
    longest chain, measured in bytes, bounds what later text can reach.
    """
    reach: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        before = max((reach.get(right[:k], 0) for k in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), len(left) + before)
        longest = max(longest, reach[left])
    return longest


class BpeModel(IdCache):
    """A byte-level BPE tokenizer file with what streaming needs; as a mapping,
    the ids (unsigned 32-bit) of stretches of text, encoded when first met."""

    def __init__(self, tokenizer_path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(tokenizer_path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE file")
        self.lookahead = sufficient_lookahead(
            m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.longest_added = max(map(len, added), default=1)
        byte_of = {c: b for b, c in byte_characters().items()}
        self.bytes_of = {i: bytes(byte_of[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in added}
        self.bytes_of |= {i: t.encode() for t, i in added.items()}

    def _ids(self, piece: str) -> list[int]:
        return self.tokenizer.encode(piece, add_special_tokens=False).ids


@functools.cache
def bpe_model(tokenizer_path: str) -> BpeModel:
    """One model per Python worker, kept between tasks."""
    return BpeModel(tokenizer_path)


class StreamEncoder:
    """Encodes a text given in pieces; emits ids as unsigned 32-bit integers."""

    def __init__(self, model: BpeModel):
        self.model = model
        self.open = ""   # text whose tokens may still change

    def feed(self, text: str) -> bytes:
        stretches = _STRETCH.findall(self.open + text)
        if not stretches:
            return b""
        self.open = stretches.pop()
        ids = b"".join(map(self.model.__getitem__, stretches))
        return ids + self._settle_endless() if len(self.open) > LONGEST_STRETCH else ids

    def finish(self) -> bytes:
        ids, self.open = self.model[self.open] if self.open else b"", ""
        return ids

    def _settle_endless(self) -> bytes:
        """Emit what is settled of a stretch that has no end yet. Its last
        characters stay: they may begin an added token's string."""
        held = max(self.model.lookahead, self.model.longest_added)
        parts = self.model.tokenizer.pre_tokenizer.pre_tokenize_str(self.open)
        ends = [end for _, (_, end) in parts[:-1] if end <= len(self.open) - held]
        encoded = self.model.tokenizer.encode(self.open, add_special_tokens=False)
        if ends:
            cuts = {ends[-1]}
        else:   # one endless part
            cuts = {end for _, end in encoded.offsets if end <= len(self.open) - held}
        # A cut lies between tokens, and not inside a character that several tokens share.
        offsets = encoded.offsets
        for k in range(len(offsets) - 1, 0, -1):
            if offsets[k - 1][1] in cuts and offsets[k][0] >= offsets[k - 1][1]:
                self.open = self.open[offsets[k - 1][1]:]
                return array("I", encoded.ids[:k]).tobytes()
        return b""


class StreamDecoder:
    """Decodes ids given in pieces; emits text as its characters are complete."""

    def __init__(self, model: BpeModel):
        self.bytes_of = model.bytes_of
        self.text = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.text.decode(b"".join(map(self.bytes_of.__getitem__, ids)))

    def finish(self) -> str:
        return self.text.decode(b"", True)


def encode_stream(model: BpeModel, text: str) -> Iterator[bytes]:
    encoder = StreamEncoder(model)
    for at in range(0, len(text), BLOCK):
        yield encoder.feed(text[at:at + BLOCK])
    yield encoder.finish()


def encode_and_decode(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str) -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns one row per input row: id, n_tokens, ids (little-endian unsigned 32-bit
    integers, as `array("I")` and numpy read them), decoded (the text that the ids
    give), and ids_sha256 and decoded_sha256, their digests in lower-case hex. Null
    texts count as empty; null ids stay null; repeated rows each give a row; an
    empty table gives an empty result. Texts pass through both transducers in
    blocks, and a task hands on about a megabyte of them at a time.
    """
    schema = pa.schema([("n_tokens", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = bpe_model(tokenizer_path)
        for batch in batches:
            for part in small_batches(batch, 1):
                encoded, decoded = [], []
                for text in part.column(1).to_pylist():
                    blocks, decoder = list(encode_stream(model, text or "")), StreamDecoder(model)
                    encoded.append(b"".join(blocks))
                    decoded.append("".join([*(decoder.feed(memoryview(ids).cast("I")) for ids in blocks), decoder.finish()]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *record_batch(schema, [len(ids) // 4 for ids in encoded], encoded, decoded).columns],
                    names=["id", *schema.names])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    result = rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, n_tokens long, ids binary, decoded string")
    return result.select(F.col("id").alias(id_col), "n_tokens", "ids", "decoded",
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
