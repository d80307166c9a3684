"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file."""

import heapq
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tastemesh.llm.words import Words, to_list_array, run_sums, split_text_column

# Size limit of each Python worker's cache of text pieces and their ids (about 40 bytes per entry).
MAX_CACHE_BYTES = 48 << 20
_PIECE_SCHEMA = pa.schema({"piece": pa.string(), "ids": pa.list_(pa.int32())})
_MAX_CHUNKS = 256

# Options that change the result and are not implemented.
_MODEL_OPTIONS = (
    "dropout continuing_subword_prefix byte_fallback ignore_merges fuse_unk".split()
)
_ADDED_TOKEN_OPTIONS = "single_word lstrip rstrip normalized".split()


class BytePairCodec:
    """Column functions that encode texts as token ids and decode them back.

    The ids match those of the ``tokenizers`` library without added special tokens, truncation or
    padding. That library's normaliser and pre-tokeniser split the text into words, since they
    define the file's Unicode rules; merging and decoding are implemented here. A special token that
    appears literally in a text is encoded as its id. Null and empty texts produce no tokens, and
    null ids decode to an empty string. Out-of-vocabulary ids are skipped. Rows are processed
    independently, with no shuffle. A very long text is encoded in full by a single task, with time
    and memory that scale with its length.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            config_json = file.read()
        _check_supported(json.loads(config_json))
        self._definition = spark.sparkContext.broadcast(config_json)
        # Workers reuse their copy of a broadcast value across tasks, so this is a per-worker cache.
        self._worker_state = spark.sparkContext.broadcast({})

    def encode(self, text: Column) -> Column:
        """Encode a text as an array of token ids."""
        return self._applied(_Encoder, "array<int>")(F.make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, joining the tokens according to the file's decoder."""
        return self._applied(_Decoder, "string")(ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of a text's ``ids`` and their ``decoded`` text, using one Python UDF."""
        round_trip_udf = self._applied(
            _RoundTrip, "struct<ids: array<int>, decoded: string>"
        )
        return round_trip_udf(F.make_valid_utf8(text))

    def _applied(self, processor_cls: type, result_type: str):
        config_broadcast = self._definition
        worker_state = self._worker_state

        @F.arrow_udf(result_type)
        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            if processor_cls.__name__ not in worker_state.value:
                worker_state.value[processor_cls.__name__] = processor_cls(
                    json.loads(config_broadcast.value)
                )
            for batch in batches:
                yield from worker_state.value[processor_cls.__name__](batch)

        return apply


def merge_symbols(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply BPE merges to one word in O(n log n), lowest rank first and leftmost on ties.

    ``merges`` maps a pair of symbols to its rank and merged symbol. The symbols form a doubly
    linked list. The heap uses lazy deletion: a merge leaves its neighbours' entries in place, and
    they are skipped as stale when popped because the pair at their position no longer matches.
    """
    n_symbols = len(symbols)
    symbols = [*symbols, None]
    next_pos = list(range(1, n_symbols + 2))
    prev_pos = list(range(-1, n_symbols))
    get_merge = merges.get
    push = heapq.heappush
    pop = heapq.heappop
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(get_merge, zip(symbols, symbols[1:])))
        if merge
    ]
    heapq.heapify(heap)
    while heap:
        merge, left = pop(heap)
        right = next_pos[left]
        if get_merge((symbols[left], symbols[right])) is not merge:
            continue
        symbols[left], symbols[right] = merge[1], None
        next_pos[left] = right = next_pos[right]
        prev_pos[right] = left
        if merge := get_merge((symbols[prev_pos[left]], symbols[left])):
            push(heap, (merge, prev_pos[left]))
        if merge := get_merge((symbols[left], symbols[right])):
            push(heap, (merge, left))
    return [symbol for symbol in symbols if symbol is not None]


class _Encoder:
    def __init__(self, config: dict):
        model = config["model"]
        self._ids = vocab = model["vocab"]
        self._unknown = vocab.get(model.get("unk_token"))
        self._suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_token_patterns = map(
            re.escape, sorted(self._added, key=len, reverse=True)
        )
        self._split_added = re.compile(
            f"({'|'.join(added_token_patterns) or '(?!)'})"
        ).split
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = tokenizers.Tokenizer.from_str(
            json.dumps(config | empty_model_config)
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str
        self._drops_space = self._words(" a\tb.\n\x0b1\x0c, ,\r") == [
            "a",
            "b",
            ".",
            "1",
            ",",
            ",",
        ]
        self._remembered = _PIECE_SCHEMA.empty_table()

    def __call__(self, texts: pa.Array) -> Iterator[pa.Array]:
        return map(self._encode_block, split_text_column(texts))

    def _encode_block(self, texts: pa.Array) -> pa.Array:
        pieces = (
            Words.of(texts) if self._drops_space else _texts_as_single_pieces(texts)
        )
        ids = self._recall_or_encode(pieces.vocabulary).take(pieces.codes)
        return to_list_array(
            ids.flatten(), run_sums(ids.value_lengths().to_numpy(), pieces.counts)
        )

    def _recall_or_encode(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, encoding only the cache misses.

        Frequent pieces tend to appear early, so a full cache stops growing and never evicts.
        """
        hit_indices = pc.index_in(self._remembered["piece"], distinct_pieces)
        cached_ids = self._remembered["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_pieces)), hit_indices)
        uncached_pieces = distinct_pieces.take(miss_indices)
        ids = array("i")
        offsets = array("i", [0])
        for piece in uncached_pieces.to_numpy(zero_copy_only=False):
            self._append_ids(piece, ids)
            offsets.append(len(ids))
        encoded = pa.ListArray.from_arrays(np.array(offsets), np.array(ids))
        if self._drops_space and self._remembered.nbytes < MAX_CACHE_BYTES:
            new_entries = pa.table([uncached_pieces, encoded], schema=_PIECE_SCHEMA)
            self._remembered = pa.concat_tables([self._remembered, new_entries])
            if self._remembered["piece"].num_chunks > _MAX_CHUNKS:
                self._remembered = self._remembered.combine_chunks()
        return pa.concat_arrays([*cached_ids.chunks, encoded]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _append_ids(self, piece: str, ids: array) -> None:
        for part in self._split_added(piece):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for word in self._words(part):
                chars = [*word[:-1], word[-1] + self._suffix]
                symbols = [self._ids.get(char, self._unknown) for char in chars]
                if None in symbols:
                    symbols = [symbol for symbol in symbols if symbol is not None]
                ids.extend(merge_symbols(symbols, self._merges))

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._pre_tokenise(self._normalise(text))]


class _Decoder:
    def __init__(self, config: dict):
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        self._byte_level = config["decoder"] is not None
        if self._byte_level:
            alphabet = _build_byte_alphabet()
            id_to_bytes = {
                token_id: bytes(map(alphabet.get, token))
                for token_id, token in id_to_token.items()
            }
        else:
            id_to_bytes = {
                token_id: token.encode() for token_id, token in id_to_token.items()
            }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._strings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )
        self._listed = self._strings.is_valid().to_numpy(zero_copy_only=False)

    def __call__(self, lists: pa.Array) -> Iterator[pa.Array]:
        yield self.decode(lists)

    def decode(self, lists: pa.Array) -> pa.Array:
        ids = lists.flatten().fill_null(-1).to_numpy()
        counts = lists.value_lengths().fill_null(0).to_numpy()
        in_vocab = self._listed[ids.clip(-1, len(self._strings) - 1)]
        if not in_vocab.all():
            ids = ids[in_vocab]
            counts = run_sums(in_vocab, counts)
        tokens = to_list_array(self._strings.take(ids), counts)
        if not self._byte_level:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


class _RoundTrip:
    def __init__(self, config: dict):
        self._encode = _Encoder(config)
        self._decode = _Decoder(config).decode

    def __call__(self, texts: pa.Array) -> Iterator[pa.Array]:
        for ids in self._encode(texts):
            yield pa.StructArray.from_arrays(
                [ids, self._decode(ids)], ["ids", "decoded"]
            )


def _texts_as_single_pieces(texts: pa.Array) -> Words:
    """Treat each text as a single piece, for tokenisers whose tokens include whitespace."""
    dict_array = texts.fill_null("").dictionary_encode()
    return Words(
        dict_array.dictionary,
        dict_array.indices.to_numpy(),
        np.ones(len(texts), np.int64),
    )


def _build_byte_alphabet() -> dict[str, int]:
    """Build the character-to-byte mapping for byte-level BPE.

    Printable bytes other than space represent themselves; the rest use code points from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    unsupported = [option for option in _MODEL_OPTIONS if model.get(option)]
    unsupported += [
        o for o in _ADDED_TOKEN_OPTIONS if any(t[o] for t in config["added_tokens"])
    ]
    if model.get("type") != "BPE":
        unsupported.append(f"model {model.get('type')}")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"decoder {decoder['type']}")
    if not config["pre_tokenizer"]:
        unsupported.append("no pre-tokeniser")
    if unsupported:
        raise ValueError(
            f"unsupported in this tokenizer file: {', '.join(unsupported)}"
        )
