"""Tokenize documents and split them into chunks that fit a training sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from assayline import storage
from assayline.llm.bounded import cache_per_worker, share
from assayline.llm.texts import (
    NON_WHITESPACE,
    binary_array,
    segment_offsets,
    map_text_batches,
    segment_ids,
    concat_ranges,
    split_words,
)

_REMEMBERED_WORDS = 500_000
_MAX_BATCH_WORDS = 500
_WORD_DELIMITER = " \x01 "
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WHITESPACE_PROBE = " Two  words,\tthen it's\n\n12 more .\r\n"
_CASE_FOLDING_PROBE = "The USA, Émile. McCoy IS here, a."
# Latin, Greek or Cyrillic letters with an optional trailing full stop or comma.
# Excludes U+0130, which lowercases to two code points.
_SIMPLE_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ωЀ-џ]+[.,]?$"


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and split the result only if it exceeds ``max_tokens``.

    Output columns are ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Null or empty text yields one chunk containing only ``eos_id``.
    Every input row is treated as a document, even with a null or duplicate id, and other columns are ignored. No
    shuffle is required. Memory use grows linearly with text length, and empty input yields no chunks.
    """
    get_tokenizer_json = share(
        documents.sparkSession, storage.read_bytes(tokenizer_file).decode()
    )
    get_encoder = cache_per_worker(
        documents.sparkSession, lambda: _Encoder(get_tokenizer_json())
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = get_encoder().encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // max_tokens)
            doc_idx = segment_ids(chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            lengths = np.minimum(
                token_counts[doc_idx] - chunk_idx * max_tokens, max_tokens
            )
            packed = binary_array(
                np.insert(ids, offsets[1:], eos_id).astype("<u4"),
                segment_offsets(lengths),
            )
            columns = [
                batch["doc_id"].take(doc_idx),
                chunk_idx.astype(np.int32),
                chunk_idx * max_tokens,
                lengths,
            ]
            yield pa.record_batch(
                [*columns, packed.cast(pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return map_text_batches(
        documents.select("doc_id", "text"), tokenize_batches, schema
    )


class _Encoder:
    """Tokenizer wrapper that produces the same token ids, caching them per word where possible.

    If the tokenizer discards whitespace, words are independent and each only needs to be tokenized once. If it is
    also case-insensitive and tokenizes a trailing full stop or comma separately, those variants share a cache entry.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], _TOKEN_IDS_TYPE)
        self.separator = self._ids_of(_WORD_DELIMITER)
        vocab = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self.drops_white_space = self._passes(_WHITESPACE_PROBE, fold=False)
        self.folds = self.drops_white_space and self._passes(
            _CASE_FOLDING_PROBE, fold=True
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets of each text."""
        return (
            self._by_word(texts, self.folds)
            if self.drops_white_space
            else self._by_text(texts)
        )

    def _passes(self, probe: str, fold: bool) -> bool:
        return np.array_equal(
            self._by_word(pa.array([probe]), fold)[0], self._ids_of(probe)
        )

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids_of(text or "") for text in texts.to_pylist()]
        return np.concatenate(ids), segment_offsets([len(text_ids) for text_ids in ids])

    def _by_word(self, texts: pa.Array, fold: bool) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, NON_WHITESPACE)
        unique_words, unique_idx = words.encode()
        strings = unique_words.cast(pa.large_string())
        is_simple = pc.and_(
            pc.match_substring_regex(strings, _SIMPLE_WORD_PATTERN), fold
        )
        normalised = pc.ascii_lower(pc.ascii_rtrim(strings, ".,"))
        last_chars = pc.utf8_slice_codeunits(strings, -1)
        has_punct = pc.and_not(is_simple, pc.utf8_is_alpha(last_chars))
        parts = pa.concat_arrays(
            [
                pc.if_else(is_simple, normalised, strings),
                pc.if_else(has_punct, last_chars, ""),
            ]
        )
        encoded_parts = parts.cast(pa.large_binary()).dictionary_encode()
        cache_idx = (
            self._entries(encoded_parts.dictionary)[encoded_parts.indices.to_numpy()]
            .reshape(2, -1)
            .T
        )
        ids_per_part = self.ids.take(cache_idx.ravel())
        ids_per_word = pa.ListArray.from_arrays(
            ids_per_part.offsets.to_numpy()[::2], ids_per_part.values
        ).take(unique_idx)
        return ids_per_word.values.to_numpy(), ids_per_word.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)

    def _entries(self, unique_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenizing and caching any misses."""
        self.words, self.ids = (
            self.words[:_REMEMBERED_WORDS],
            self.ids[:_REMEMBERED_WORDS],
        )
        # Build the hash table from the batch's words and probe it with the much larger cache.
        matches = pc.index_in(self.words, unique_words)
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_alpha = pc.utf8_is_alpha(unique_words.cast(pa.large_string())).to_numpy(
            zero_copy_only=False
        )
        for mask, tokenize in (
            (is_alpha, self._tokenize_plain),
            (~is_alpha, self._tokenize),
        ):
            miss_idx = np.flatnonzero(mask & (cache_idx < 0))
            new_words, cache_idx[miss_idx] = unique_words.take(miss_idx), len(
                self.words
            ) + np.arange(len(miss_idx))
            strings = (
                new_words.cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            new_ids = (
                tokenize(strings[i : i + _MAX_BATCH_WORDS])
                for i in range(0, len(miss_idx), _MAX_BATCH_WORDS)
            )
            self.words, self.ids = pa.concat_arrays(
                [self.words, new_words]
            ), pa.concat_arrays([self.ids, *new_ids])
        return cache_idx

    def _tokenize_plain(self, words: list[str]) -> pa.ListArray:
        """Tokenize alphabetic words, omitting the delimiter if the end-of-word token count matches the word count."""
        ids = self._ids_of(" ".join(words) if self.ends_word.any() else "")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (
            pa.ListArray.from_arrays(np.append(0, ends), ids)
            if len(ends) == len(words)
            else self._tokenize(words)
        )

    def _tokenize(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word.

        The fast path encodes one string with a rare delimiter token between words. If the split is ambiguous, e.g.
        because a word also contains that token, fall back to the tokenizer's token-to-word mapping.
        """
        ids = self._ids_of(_WORD_DELIMITER.join(words))
        is_delimiter = (ids[:, None] == self.separator).any(axis=1)
        if len(self.separator) == 1 and is_delimiter.sum() == len(words) - 1:
            ids = ids[~is_delimiter]
            word_idx = np.cumsum(is_delimiter)[~is_delimiter]
        else:
            encoded = self.tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids, word_idx = encoded.ids, encoded.word_ids
        return pa.ListArray.from_arrays(
            np.searchsorted(word_idx, np.arange(len(words) + 1)),
            pa.array(ids, pa.uint32()),
        )

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )
