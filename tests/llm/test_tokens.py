"""BPE, token files and piece counts against the tokenizers library."""

import os
import random
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from strata.llm import bpe, token_files
from strata.llm.huffman import STRIDE, Code, code_lengths
from strata.llm.jobs import BYTE_BPE, vocabulary
from strata.llm.pieces import PieceCounter

ODD_TEXTS = [None, "", " ", "  a", "a  \n", "it's 'street !'s 's's 'll'", "a\x1cb", "漢字 １２３ ½ é", "'", "🙂🙂 ok", "x" * 3000,
             "<|endoftext|>a <|endoftext|>", "same", "same"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary(BYTE_BPE))


def test_ids_equal_the_library_on_random_texts(library):
    rng = random.Random(1)
    parts = ["a", "s", "'", " ", "\n", "t", "re", "ll", "1", "!", "é", "漢", "  ", "the", "ing", "\t", "ve", "Z"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(5000)]
    model = bpe.encoder(vocabulary(BYTE_BPE))
    ids, bounds = model.encode(pa.array(texts))
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected
    data, cuts = model.decode(ids, bounds)
    assert [bytes(data[a:b]).decode() for a, b in zip(cuts, cuts[1:])] == [t or "" for t in texts]


def test_token_files_return_all_ids_in_document_order(spark, library):
    order = random.Random(2).sample(range(len(ODD_TEXTS)), len(ODD_TEXTS))
    docs = spark.createDataFrame([(i, ODD_TEXTS[i]) for i in order], "doc_id long, text string").repartition(3)
    path = f"{spark.conf.get('spark.strata.output.dir')}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(docs, path, vocabulary(BYTE_BPE), end_id=2)
    expected = [e.ids + [2] for e in library.encode_batch([t or "" for t in ODD_TEXTS], add_special_tokens=False)]
    assert {r["doc_id"]: r["ids"] for r in token_files.read_tokens(spark, path).collect()} == dict(enumerate(expected))
    index = sorted(token_files.token_index(spark, path).collect())
    starts = np.cumsum([0, *map(len, expected)])
    assert [tuple(r) for r in index] == [
        (i, starts[i], len(e), zlib.crc32(np.array(e, "<u4").tobytes())) for i, e in enumerate(expected)]


def test_no_documents_make_empty_token_files(spark):
    path = f"{spark.conf.get('spark.strata.output.dir')}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, vocabulary(BYTE_BPE), end_id=2)
    assert token_files.token_index(spark, path).count() == 0


@pytest.mark.parametrize("symbols,size", [(1, 5), (2, 1000), (300, 129), (40_000, 100_000)])
def test_huffman_round_trip_within_the_length_limit(symbols, size):
    ids = np.minimum(np.random.default_rng(0).zipf(1.2, size) - 1, symbols - 1).astype(np.int32)
    lengths = code_lengths(np.bincount(ids), 17)
    assert lengths.max() <= 17 and (2.0 ** -lengths[lengths > 0].astype(float)).sum() <= 1
    code = Code(lengths)
    bits, marks = code.encode(ids)
    sizes = np.full(len(marks), STRIDE)
    sizes[-1] = size - (len(marks) - 1) * STRIDE
    assert (code.decode(np.frombuffer(bits, np.uint8), marks, sizes) == ids).all()


def test_piece_counts_equal_greedy_word_pieces():
    rng = random.Random(3)
    for _ in range(50):
        first, rest = ({"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(9)} for _ in range(2))
        vocab = {t: i for i, t in enumerate(["[UNK]", *sorted(first), *("##" + t for t in sorted(rest))])}
        library = Tokenizer(models.WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=100))
        words = ["".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(60)]
        expected = [0 if e.tokens == ["[UNK]"] else len(e.tokens) for e in library.encode_batch(words)]
        counter = PieceCounter([t.encode() for t in first], [t.encode() for t in rest])
        assert counter.count(pa.array(words)).tolist() == expected


def test_vocabulary_folder_is_given():
    assert os.path.exists(vocabulary(BYTE_BPE))
