"""Document tokenization using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyworks.llm.arrays import sizes_to_offsets
from tallyworks.llm.texts import batch_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_BYTES_PER_BATCH = 2**21
_WORDS_PER_CALL = 2**12
_MAX_REMEMBERED_BYTES = 40 * 2**20
_MAX_REMEMBERED_CHUNKS = 256
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


def default_tokenizer_file() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class TextEncoder:
    """Encodes texts within a task. Special tokens are neither added nor recognised in the input.

    Byte-level BPE never merges across words, so with such a tokenizer each distinct word is encoded
    once and cached. The resulting ids are identical to those from encoding the whole text.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._known = pa.schema(
            {"word": pa.large_string(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield a uint32 array of token ids for each text, in order."""
        # This setting does not survive pickling.
        self._tokenizer.encode_special_tokens = True
        for batch in batch_texts(texts, _BYTES_PER_BATCH):
            if self._token_bytes is not None:
                yield from self._encode_by_word(batch)
                continue
            for text in batch:
                encoding = self._tokenizer.encode(
                    text.decode(), add_special_tokens=False
                )
                yield np.array(encoding.ids, "<u4")

    def _encode_by_word(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        data = b"".join(texts)
        text_bounds = sizes_to_offsets([len(text) for text in texts])
        word_bounds = _find_word_boundaries(np.frombuffer(data, np.uint8), text_bounds)
        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_bounds) - 1, buffers
        ).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)]
        return (
            ids[start:stop] for start, stop in zip(offsets, offsets[1:], strict=False)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding any cache misses. ``words`` must be distinct."""
        indices = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        hit_idx = indices.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        new = words.take(miss_idx)
        batch_starts = range(0, len(new), _WORDS_PER_CALL)
        new_ids = [
            self._encode_words(new.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        ]
        if new_ids:
            self._remember(pa.table({"word": new, "ids": pa.concat_arrays(new_ids)}))
        order = np.argsort(np.append(hit_idx, miss_idx))
        return pa.concat_arrays(
            [pa.array([], _TOKEN_IDS_TYPE), *cached_ids.chunks, *new_ids]
        ).take(order)

    def _remember(self, new: pa.Table) -> None:
        """Append words to the cache as a separate chunk to avoid copying existing entries."""
        if self._known.nbytes > _MAX_REMEMBERED_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            self._known = self._known.slice(0, len(self._known) // 2)
        if self._known["word"].num_chunks > _MAX_REMEMBERED_CHUNKS:
            self._known = self._known.combine_chunks()
        self._known = pa.concat_tables([self._known, new])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in one tokenizer call, then split the ids per word by token byte length."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [words.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        word_bounds = sizes_to_offsets(pc.binary_length(words).to_numpy())
        offsets = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), word_bounds)
        return pa.LargeListArray.from_arrays(offsets, ids)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, regardless of context.

    It splits before a space that has a visible ASCII character on either side, before a line feed
    that follows one, and between an ASCII letter and a comma or full stop.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_space = data == 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space | (data == 0x0A))[1:] & is_visible[:-1]
    is_boundary[1:-1] |= ((data == ord(",")) | (data == ord(".")))[1:] & is_letter[:-1]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
