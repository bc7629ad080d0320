"""Pack tokenised documents into fixed-length training sequences.

Sum-of-squares packing: a document goes where the sum, over all gap sizes, of
the squared number of open sequences with that gap becomes smallest.  Documents
are placed from long to short and a sequence is opened only when none has room.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioflow.llm.scratch import written

CAPACITY = 2048
#: Pieces that one task packs together; more waste less room and take more memory.
GROUP_ROWS = 10_000
END_OF_DOCUMENT = 0

_GPT2_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_encoder(spec: str) -> Callable[[str], np.ndarray]:
    """Text to token ids for the JSON text of a ``tokenizers`` file, without added special tokens.

    A plain byte-level BPE whose merges are listed in the order of their ids
    runs in tiktoken, which gives the same ids several times faster; any other
    tokenizer runs as it is.
    """
    parts = json.loads(spec)
    model, split = parts["model"], parts.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
             and split.get("use_regex", True) and not parts.get("normalizer") and not model.get("ignore_merges")
             and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix"))
    if plain:
        vocabulary = model["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        merged = [vocabulary["".join(pair)] for pair in pairs]
        plain = merged == sorted(merged)
    if not plain:
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(spec)
        return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    import tiktoken
    # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    encoding = tiktoken.Encoding("corpus", pat_str=_GPT2_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: whole if it fits, else full pieces after a first one with the rest."""
    start, end = 0, (length - 1) % capacity + 1 if length > capacity else length
    while start < length:
        yield start, end - start
        start, end = end, end + capacity


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by sum-of-squares packing."""
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    open_count = np.zeros(capacity + 1, dtype=np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        gaps = np.flatnonzero(open_count[need:capacity]) + need
        if len(gaps):
            left = gaps - need
            # How much the sum of squares grows: one sequence leaves its gap and enters the smaller one, if any is left.
            growth = np.where(left > 0, 2 * open_count[left] + 1, 0) - 2 * open_count[gaps] + 1
            gap = int(gaps[growth.argmin()])
            open_count[gap] -= 1
            number = open_at[gap].pop()
        else:
            gap, number, used = capacity, used, used + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > need:
            open_count[gap - need] += 1
            open_at[gap - need].append(number)
    return sequence, offset


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset.  A null text is an empty one, which still has its end
    token; repeated rows and null ids are packed like any other row; an empty
    table gives an empty result.  Other columns are ignored.  Pieces are spread
    evenly over groups of about ``group_rows``, each packed by one task.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, row = token_encoder(spec), 0
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encode(text or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    rows.append((doc, piece, start, length, zlib.crc32(ids[start:start + length]), row))
                    row += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "row"]
    doc_type = pa.int64() if id_type == "bigint" else pa.int32() if id_type == "int" else pa.string()
    types = [doc_type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    pieces = written(docs.select("doc_id", "text").mapInArrow(
        tokenise, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, row long"))
    groups = max(1, -(-pieces.count() // group_rows))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("row", "ascending")])
        number, offset = place(group["length"].to_numpy(), capacity)
        number += group["bucket"].to_numpy() << 32
        return group.drop_columns(["row", "bucket"]).append_column(
            "sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    bucket = F.pmod(F.xxhash64("doc_id", "piece", "row"), F.lit(groups))
    return pieces.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(
        pack_group, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the whole documents table into sequences of 2048 tokens.

    ``tokenizer_file`` defaults to the byte-level BPE in the folder that
    TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), file)
