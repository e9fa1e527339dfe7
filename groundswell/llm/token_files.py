"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

The corpus is a sequence of *parts* in ascending ``doc_id`` order. All numbers are little-endian.

- ``<part>.tokens``: the concatenated token ids of the part's documents, as unsigned 16-bit integers, or
  32-bit if the vocabulary requires it.
- ``<part>.offsets``: unsigned 64-bit token offsets into that file, one per document start plus a final end offset.
- ``<part>.doc_ids``: the signed 64-bit id of each document. Null ids sort last and are omitted from this file.
- ``manifest``: a Parquet table of the parts, written last. ``base`` is the token count of all preceding parts.

Each task attempt writes to unique file names, and only files listed in the manifest belong to the corpus.
Failed or duplicate task attempts therefore cannot corrupt it.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col
from tokenizers import Tokenizer

from groundswell.llm.documents import doc_id, text_key, text_or_empty
from groundswell.llm.prefix_sums import with_prefix_sums
from groundswell.llm.ragged import RaggedArray
from groundswell.llm.staging import store
from groundswell.llm.tokens import TOKEN_ID_DTYPE, CachingEncoder, distribute_encoder
from groundswell.llm.words import split_batches
from groundswell.operators.partitioning import repartition_by_keys
from groundswell.storage.folders import Folder
from groundswell.storage.workspace import create_workspace

_MANIFEST_SCHEMA = "part long, name string, id_type string, n_docs long, n_tokens long"
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame, folder: Folder, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, write them to ``folder`` and return the manifest.

    The folder must not already contain a corpus. A null or empty text is written as just ``end_id``. Every
    row is written: rows with the same id are adjacent, and rows with a null id come last. Empty input
    produces an empty manifest.
    """
    if (folder / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    write_partition = partial(
        _write_part,
        uri=folder.create().uri,
        encoder=distribute_encoder(docs.sparkSession, tokenizer_path),
        end_id=end_id,
        id_type="<u2" if max_token_id < 2**16 else "<u4",
    )
    sort_keys = asc_nulls_last("doc_id"), "text_key"
    sorted_docs = (
        docs.select(doc_id(), text_key(), text_or_empty())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with create_workspace(docs.sparkSession, "token-parts") as scratch:
        parts = store(
            sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA), scratch
        )
        with folder.publishing("manifest") as staging_folder:
            staging_folder.write(
                with_prefix_sums(parts, [], ["part"], scratch, base=col("n_tokens"))
            )
    return read_manifest(folder)


def read_manifest(folder: Folder) -> DataFrame:
    """Read the manifest of the corpus in ``folder``, with one row per part."""
    return (folder / "manifest").read(f"{_MANIFEST_SCHEMA}, base long")


def read_token_files(folder: Folder) -> DataFrame:
    """Read one row per document: ``doc_id``, its ``start`` offset in the corpus, ``n_tokens`` and ``ids``."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return repartition_by_keys(read_manifest(folder), "part").mapInArrow(
        partial(_read_parts, uri=folder.uri), schema
    )


class TokenPart:
    """Random-access reader for one part. Memory-maps locally mounted files and uses range reads for remote ones."""

    def __init__(self, uri: str, name: str, id_type: str):
        filesystem, folder = fs.FileSystem.from_uri(uri)
        open_file = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )
        with open_file(f"{folder}/{name}.offsets") as offsets_file, open_file(
            f"{folder}/{name}.doc_ids"
        ) as doc_ids_file:
            self.offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
            non_null_ids = pa.array(np.frombuffer(doc_ids_file.read(), "<i8"))
        self.doc_ids = pa.concat_arrays(
            [non_null_ids, pa.nulls(len(self) - len(non_null_ids), pa.int64())]
        )
        self._tokens = open_file(f"{folder}/{name}.tokens")
        self._type = np.dtype(id_type)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def documents(self, start: int, end: int) -> RaggedArray:
        """Return the token ids of the documents from index ``start`` to ``end`` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        itemsize = self._type.itemsize
        self._tokens.seek(offsets[0] * itemsize)
        buffer = self._tokens.read_buffer((offsets[-1] - offsets[0]) * itemsize)
        return RaggedArray(np.frombuffer(buffer, self._type), offsets - offsets[0])

    def __enter__(self) -> "TokenPart":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._tokens.close()


def _write_part(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: Callable[[], CachingEncoder],
    end_id: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    batch_iter = split_batches(batches)
    if (first_batch := next(batch_iter, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06d}-{uuid.uuid4().hex[:12]}"
    n_docs = 0
    n_tokens = 0
    filesystem, folder = fs.FileSystem.from_uri(uri)
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{folder}/{name}.{extension}")
            )
            for extension in ("tokens", "offsets", "doc_ids")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batch_iter):
            ids = encoder().encode(batch["text"], end_id)
            tokens_file.write(ids.values.astype(id_type))
            offsets_file.write((n_tokens + ids.bounds[1:]).astype("<u8"))
            doc_ids_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(ids), n_tokens + len(ids.values)
    yield pa.RecordBatch.from_pylist(
        [
            dict(
                part=partition_id,
                name=name,
                id_type=id_type,
                n_docs=n_docs,
                n_tokens=n_tokens,
            )
        ]
    )


def _read_parts(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with TokenPart(uri, entry["name"], entry["id_type"]) as part:
            batch_starts = np.flatnonzero(
                np.diff(part.offsets[:-1] // _TOKENS_PER_BATCH, prepend=-1)
            ).tolist()
            for start, end in pairwise([*batch_starts, len(part)]):
                ids = part.documents(start, end)
                yield pa.record_batch(
                    {
                        "doc_id": part.doc_ids[start:end],
                        "start": entry["base"] + part.offsets[start:end],
                        "n_tokens": ids.sizes,
                        "ids": ids.holding(
                            ids.values.astype(TOKEN_ID_DTYPE)
                        ).to_binary(),
                    }
                )
