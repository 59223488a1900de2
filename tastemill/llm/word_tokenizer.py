"""Fast per-word encoding for ``tokenizers`` vocabularies that lowercase text and discard whitespace."""

import json
import re
from array import array

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Preprocessing config of the CLIP family of tokenizers, as defined in their vocabulary files.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_LATIN_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
# ASCII punctuation, excluding apostrophes and angle brackets, which may start their own token.
_PUNCTUATION = "[!-&(-/:;=?@]*"
# Byte-level vocabularies map unprintable bytes, in order, to code points starting at U+0100.
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate([*range(33), *range(127, 161), 173])
}
_CACHE_BYTES = 32 << 20


class WordTokenizer:
    """Encodes texts into token ids packed as unsigned 32-bit integers, without adding special tokens.

    A small set of words makes up most of a corpus, so each distinct word is tokenized once and Arrow concatenates
    the ids for each text. Tokenizers whose preprocessing differs from the config above fall back to encoding whole
    texts. Both paths produce the same ids as the ``tokenizers`` library.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_by_word(self._tokenizer)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of packed ids. Texts must be non-null."""
        if not self._by_word:
            return self._encode_any(texts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, splitting "Word," into "word" and "," so that variants of a word share one cache entry."""
        parts = pc.extract_regex(
            words, f"^(?P<letters>{_LATIN_LETTERS})(?P<marks>{_PUNCTUATION})$"
        )
        normalized = pc.coalesce(
            pc.utf8_lower(pc.struct_field(parts, "letters")), words
        )
        ids = self._look_up(
            pa.concat_arrays(
                [normalized, pc.struct_field(parts, "marks").fill_null("")]
            )
        )
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Cached words keep their dictionary indices, and cache misses are appended after them.
        dict_encoded = pa.concat_arrays([self._known, words]).dictionary_encode()
        indices = dict_encoded.indices[len(self._known) :]
        misses = dict_encoded.dictionary[len(self._known) :]
        is_latin = pc.match_substring_regex(misses, f"^{_LATIN_LETTERS}$")
        new_ids = pc.replace_with_mask(
            misses.cast(pa.binary()),
            is_latin,
            self._encode_plain(misses.filter(is_latin)),
        )
        new_ids = pc.replace_with_mask(
            new_ids,
            pc.invert(is_latin),
            self._encode_any(misses.filter(pc.invert(is_latin))),
        )
        ids = pa.concat_arrays([self._known_ids, new_ids])
        # Frequent words appear early, so rejecting new entries once the cache is full costs little.
        if dict_encoded.dictionary.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = dict_encoded.dictionary, ids
        return ids.take(indices)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode lowercase Latin words, which need no normalization or pre-tokenization (two thirds of the work)."""
        byte_level = (
            word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            for word in words.cast(pa.binary()).to_pylist()
        )
        token_lists = map(self._tokenizer.model.tokenize, byte_level)
        return pa.array(
            (
                array("I", [token.id for token in tokens]).tobytes()
                for tokens in token_lists
            ),
            pa.binary(),
        )

    def _encode_any(self, texts: pa.Array) -> pa.Array:
        encoded = (
            self._tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            (array("I", encoding.ids).tobytes() for (encoding,) in encoded), pa.binary()
        )


def _encodes_by_word(tokenizer: Tokenizer) -> bool:
    def get_steps(stage, key: str) -> list[dict] | None:
        return json.loads(stage.__getstate__()).get(key) if stage else None

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        get_steps(tokenizer.normalizer, "normalizers") == _NORMALIZERS
        and get_steps(tokenizer.pre_tokenizer, "pretokenizers") == _PRE_TOKENIZERS
        and all(re.fullmatch(r"<\S+>", content) for content in added_tokens)
    )
