"""Byte-pair encoding and decoding, using a lookup table of the corpus's distinct words.

BPE merges dominate the cost of tokenisation and words repeat heavily in a corpus, so each distinct
word is encoded once. Its token ids are then joined back to every occurrence: by broadcast for the
most frequent words (the head) and by shuffle join for the rest (see ``lookup``).
"""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from wardbook.llm.batches import (
    Tokens,
    get_bytes_and_offsets,
    map_batches,
    lengths_to_offsets,
    split_words,
)
from wardbook.llm.lookup import (
    HEAD_BYTES,
    BroadcastTable,
    Splitter,
    count_tokens,
    lookup_head_indices,
    split_table,
)
from wardbook.llm.rows import (
    ROW,
    ROW_SCHEMA,
    hint_shuffle_join,
    join_on_row_key,
    store,
    select_texts,
)

_WORDS_PER_CALL = 2000

# Token ids and pieces are several times larger than the dictionary-encoded input.
_EXPANSION_FACTOR = 6

# Possible lead bytes of a whitespace character in UTF-8.
_WHITE_SPACE_LEAD_BYTES = b" \t\n\v\f\r\xc2\xe1\xe2\xe3"


def encode(
    docs: DataFrame, tokenizer_file: str | Path, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Return ``ROW`` and the token ``ids`` for each input row, without adding special tokens.

    The ids match the ``tokenizers`` library's output for the full text with truncation and padding
    disabled. Empty and null texts produce no ids. The tokenizer may drop whitespace or, like
    byte-level tokenizers, attach a leading space to each word. Tokenizers that merge across word
    boundaries are rejected.
    """
    dict_encoded_df, head = _dictionary_encode_docs(
        docs, _load_tokenizer(tokenizer_file), head_bytes
    )
    schema = f"{ROW_SCHEMA}, ids array<int>"
    return map_batches(
        dict_encoded_df, partial(_expand_to_token_ids, head), schema, _EXPANSION_FACTOR
    )


def decode(encoded_df: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` text for each row, including special tokens.

    The id-to-piece lookup runs map-side, since that table is no larger than the tokenizer file.
    Null and unknown ids are skipped, and a row without ids decodes to an empty string.
    """
    decode_ids = _make_decoder(_load_tokenizer(tokenizer_file))
    ids_df = encoded_df.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<int>")
    )
    schema = "doc_id bigint, ids array<int>, decoded string"
    return map_batches(
        ids_df, lambda batch: {"decoded": decode_ids(batch["ids"])}, schema
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str | Path, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Apply ``encode`` and ``decode`` in one step, using one Python worker per task, not two."""
    tokenizer = _load_tokenizer(tokenizer_file)
    (dict_encoded_df, head), decode_ids = _dictionary_encode_docs(
        docs, tokenizer, head_bytes
    ), _make_decoder(tokenizer)

    def round_trip(batch):
        ids = _expand_to_token_ids(head, batch)["ids"]
        return {"ids": ids, "decoded": decode_ids(ids)}

    return map_batches(
        dict_encoded_df,
        round_trip,
        "doc_id bigint, ids array<int>, decoded string",
        _EXPANSION_FACTOR,
    )


def _dictionary_encode_docs(
    docs: DataFrame, tokenizer: Tokenizer, head_bytes: int
) -> tuple[DataFrame, BroadcastTable]:
    """Dictionary-encode documents, returning the encoded rows and the broadcast head table.

    Each row has an ``outline`` of indices into the head, and ``rare_ids`` for words outside it.
    """
    texts = select_texts(docs)
    split = _make_splitter(tokenizer)
    word_counts = count_tokens(texts, split, "string")
    encoded_words = map_batches(
        word_counts,
        partial(_encode_words, tokenizer),
        "token string, uses bigint, ids array<int>",
    )
    entry_bytes = octet_length("token") + 4 * size("ids") + 8
    head, tail = split_table(store(encoded_words, "word-ids"), entry_bytes, head_bytes)

    rare_words = map_batches(
        texts,
        partial(_extract_rare_words, split, head),
        f"{ROW_SCHEMA}, words array<string>",
    )
    occurrences = rare_words.select(
        *ROW, posexplode("words").alias("position", "token")
    ).join(tail, "token")
    ordered_ids = sort_array(collect_set(struct("position", "ids"))).getField("ids")
    rare_ids = (
        occurrences.repartition(*ROW).groupBy(*ROW).agg(ordered_ids.alias("rare_ids"))
    )

    dict_encoded_df = map_batches(
        texts,
        partial(_dictionary_encode_batch, split, head),
        f"{ROW_SCHEMA}, outline binary",
    )
    # With a broadcast join, one task would dictionary-encode and expand in two Python workers.
    # Executors keep every worker they start, so the extra memory would affect all later jobs.
    return (
        join_on_row_key(
            dict_encoded_df, hint_shuffle_join(store(rare_ids, "rare-ids"))
        ),
        head,
    )


def _make_decoder(tokenizer: Tokenizer) -> Callable[[pa.ListArray], pa.Array]:
    """Build a function that decodes lists of token ids to strings."""
    all_ids = range(max(tokenizer.get_vocab().values()) + 1)
    id_to_piece = pa.array([tokenizer.id_to_token(id_) for id_ in all_ids], pa.string())
    in_vocab = np.append(id_to_piece.is_valid().to_numpy(zero_copy_only=False), False)
    decoder = tokenizer.decoder

    def decode_ids(ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        valid_indices = np.flatnonzero(in_vocab[flat_ids.clip(-1, len(id_to_piece))])
        pieces = pa.ListArray.from_arrays(
            np.searchsorted(valid_indices, offsets),
            id_to_piece.take(flat_ids[valid_indices]),
        )
        if decoder is None:
            return pc.binary_join(pieces, " ")
        return pa.array(map(decoder.decode, pieces.to_pylist()), pa.string())

    return decode_ids


def _load_tokenizer(tokenizer_file: str | Path) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _make_splitter(tokenizer: Tokenizer) -> Splitter:
    """Choose a word splitter for which per-word encoding matches full-text encoding."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    lead_bytes = _WHITE_SPACE_LEAD_BYTES + bytes(
        {token.content.encode()[0] for token in added_tokens}
    )
    probe = " Words, one  by\none of the words.\t" + "".join(
        f"a {token.content} b" for token in added_tokens
    )
    expected = tokenizer.encode(probe, add_special_tokens=False)
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        pre_tokenizer is not None
        and len(pre_tokenizer.pre_tokenize_str("two words")) > 1
    ):
        for split in (split_words, partial(_split_before_spaces, lead_bytes)):
            (words,) = split(pa.array([probe])).as_lists().to_pylist()
            actual = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            if actual.ids == expected.ids:
                return split
    raise ValueError(
        "this tokenizer merges across white space, so words cannot be encoded apart"
    )


def _split_before_spaces(unless_before: bytes, texts: pa.Array) -> Tokens:
    """Split texts losslessly before each space not followed by a byte in ``unless_before``.

    A space followed by more whitespace or a special token may belong to the preceding whitespace.
    """
    data, offsets = get_bytes_and_offsets(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    split_points = spaces[~np.isin(data[spaces + 1], list(unless_before))]
    bounds = np.union1d(split_points, offsets).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return Tokens.of(words, np.searchsorted(bounds, offsets))


def _encode_words(tokenizer: Tokenizer, batch: pa.RecordBatch) -> dict:
    ids, lengths = [], []
    for start in range(0, len(batch), _WORDS_PER_CALL):
        words = batch["token"].slice(start, _WORDS_PER_CALL).to_pylist()
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        )
    offsets = lengths_to_offsets(np.concatenate(lengths))
    return {"ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids))}


def _extract_rare_words(
    split: Splitter, head: BroadcastTable, batch: pa.RecordBatch
) -> dict:
    words = split(batch["text"])
    return {"words": words.only(lookup_head_indices(head, words) < 0).as_lists()}


def _dictionary_encode_batch(
    split: Splitter, head: BroadcastTable, batch: pa.RecordBatch
) -> dict:
    """Encode each text as 1-based word indices into the head table, with 0 for rare words.

    Uses a byte-stream-split layout: all first bytes, then all second bytes, and so on. The high
    bytes are mostly zero, so the compressed shuffle data is far smaller than the text or its ids.
    """
    words = split(batch["text"])
    indices = (lookup_head_indices(head, words) + 1)[words.codes].astype("<i4")
    bytes_per_text = np.split(
        indices.view(np.uint8).reshape(-1, 4), words.offsets[1:-1]
    )
    return {"outline": [index_bytes.T.tobytes() for index_bytes in bytes_per_text]}


def _expand_to_token_ids(head: BroadcastTable, batch: pa.RecordBatch) -> dict:
    buffers = batch["outline"].to_pylist()
    bytes_per_text = [
        np.frombuffer(buffer, np.uint8).reshape(4, -1).T for buffer in buffers
    ]
    head_indices = np.concatenate(bytes_per_text).ravel().view("<i4") - 1
    head_refs = pa.array(head_indices, mask=head_indices < 0).dictionary_encode()
    rare_indices = (
        len(head_refs.dictionary) + np.cumsum(head_indices < 0, dtype=np.int32) - 1
    )

    head_ids = head.column("ids").take(head_refs.dictionary)
    rare_ids = batch["rare_ids"].flatten().cast(head_ids.type)
    ids_lookup = pa.concat_arrays([head_ids, rare_ids])
    ids_per_word = ids_lookup.take(
        pc.coalesce(head_refs.indices, pa.array(rare_indices))
    )
    offsets = ids_per_word.offsets.to_numpy()[
        lengths_to_offsets([len(index_bytes) for index_bytes in bytes_per_text])
    ]
    return {"ids": pa.ListArray.from_arrays(offsets, ids_per_word.values)}
