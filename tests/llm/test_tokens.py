"""Test tokenization, token count rollups and token files."""

import json
import random
from collections import Counter
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from holdfast.llm.token_counts import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from holdfast.llm.token_files import (
    TokenShard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from holdfast.llm.tokenization import Encoder, SharedTokenizer
from holdfast.llm.word_cache import WordCache
from holdfast.session import create_local_dataframe
from holdfast.sources import filesystem
from tests.llm.corpora import (
    collect_multiset,
    documents,
    id_order,
    edge_case_documents,
    reference_tokenizer,
    random_text,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
COUNT_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return SharedTokenizer.load(spark, BYTE_BPE)


@pytest.mark.parametrize(
    ("name", "changes"),
    [
        (BYTE_BPE, {}),
        (WORD_BPE, {}),
        (BYTE_BPE, {"normalizer": {"type": "Prepend", "prepend": "_"}}),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(name, changes):
    parts = [
        *" \n\n  \t\r\x0b\x1c\x85  　́ΣİÉ日😀.,'1",
        "'s",
        "word",
        "<|endoftext|>",
        "x" * 60,
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(4000)]
    tokenizer_json = json.dumps(
        json.loads(reference_tokenizer(name).to_str()) | changes
    )
    reference = Tokenizer.from_str(tokenizer_json)
    reference.encode_special_tokens = True

    ids, offsets = Encoder(tokenizer_json).encode(
        pa.array([text.encode() for text in texts])
    )
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_word_cache_respects_size_limit_and_handles_hash_collisions():
    encode = Mock(
        side_effect=lambda words: pa.array([word[::-1] for word in words.to_pylist()])
    )
    cache = WordCache(encode, max_bytes=20_000)
    rng = random.Random(5)
    colliding_words = [f"beginning{n:03}and-the-end".encode() for n in range(200)]
    vocabulary = [
        *(f"w{n}".encode() for n in range(3000)),
        *colliding_words,
        b"long" * 10_000,
    ]
    for words in [
        [b"frequent"],
        [],
        *(rng.sample(vocabulary, rng.randrange(1500)) for _ in range(40)),
    ]:
        assert cache(pa.array(words, pa.binary())).to_pylist() == [
            word[::-1] for word in words
        ]
        assert cache.n_bytes <= 20_000
    encode.reset_mock()
    assert (
        cache(pa.array([b"frequent"])).to_pylist() == [b"tneuqerf"]
        and not encode.called
    )


def test_totals_match_reference_tokenizer_on_edge_cases(spark, tokenizer):
    rows = edge_case_documents()
    reference = reference_tokenizer(BYTE_BPE)
    docs_df = documents(spark, rows).withColumns(
        {"source": lit("web"), "lang": lit(None)}
    )
    rollup = TokenRollup.open(spark)
    assert (
        rollup.commit(
            "nothing", build_insert_deltas(count_tokens(docs_df.limit(0), tokenizer))
        )
        and rollup.totals().isEmpty()
    )
    rollup.commit("everything", build_insert_deltas(count_tokens(docs_df, tokenizer)))
    n_tokens = sum(
        len(reference.encode(text or "", add_special_tokens=False)) for _, text in rows
    )
    n_bytes = sum(len((text or "").encode()) for _, text in rows)
    assert rollup.totals().collect() == [
        ("web", None, tokenizer.version, len(rows), n_tokens, n_bytes)
    ]


def test_deltas_apply_exactly_once_across_replays_and_crashes(
    spark, tmp_path, monkeypatch
):
    def make_counts_df(*rows):
        return create_local_dataframe(spark, rows, COUNT_SCHEMA)

    web_row = ("web", "en", "v1", 10, 40)
    book_row = ("books", "de", "v1", 7, 30)
    null_row = (None, None, "v1", None, 0)
    rollup = TokenRollup.open(spark, str(tmp_path))
    assert rollup.commit(
        "load",
        build_insert_deltas(
            make_counts_df(web_row, web_row, web_row, book_row, null_row)
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(filesystem, "create_file", Mock(side_effect=OSError("stopped")))
        rollup.commit("takedown", build_delete_deltas(make_counts_df(book_row)))

    rollup = TokenRollup.open(spark, str(tmp_path))
    assert rollup.commit("takedown", build_delete_deltas(make_counts_df(book_row)))
    updated_df = make_counts_df(("web", "en", "v1", 12, 44), ("web", "en", "v2", 9, 40))
    assert rollup.commit(
        "recount", build_update_deltas(make_counts_df(web_row, web_row), updated_df)
    )
    assert not rollup.commit("takedown", build_delete_deltas(make_counts_df(book_row)))
    assert collect_multiset(rollup.totals()) == Counter(
        [
            ("web", "en", "v1", 2, 22, 84),
            ("web", "en", "v2", 1, 9, 40),
            (None, None, "v1", 1, 0, 0),
        ]
    )


def test_token_files_round_trip_all_documents_in_id_order(spark, tokenizer, tmp_path):
    rows = [
        *edge_case_documents(),
        *((n, random_text(n, n) + "!") for n in reversed(range(40))),
        (950, random_text(1, 400_000)),
    ]
    output_dir = f"{tmp_path}/token files"
    reference = reference_tokenizer(BYTE_BPE)
    write_token_files(
        documents(spark, rows), output_dir, tokenizer, end_id=0, sequence_length=16
    )

    stored = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = Counter(
        (n, (*reference.encode(text or "", add_special_tokens=False).ids, 0))
        for n, text in rows
    )
    assert (
        Counter(
            (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
            for row in stored
        )
        == expected
    )
    assert [row.doc_id for row in stored] == sorted(
        (doc_id for doc_id, _ in rows), key=id_order
    )
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]


def test_shards_provide_zero_copy_random_access_to_fixed_length_sequences(
    spark, tokenizer, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n, random_text(n, 300)) for n in range(40)]
    write_token_files(
        documents(session, rows[::-1]),
        str(tmp_path),
        tokenizer,
        0,
        sequence_length=5,
        shard_tokens=2000,
    )

    tokens = []
    manifest = read_manifest(spark, str(tmp_path)).orderBy("first_token").collect()
    for entry in manifest:
        shard = TokenShard(entry.path)
        assert (len(shard), len(tokens)) == (entry.n_sequences, entry.first_token)
        assert np.shares_memory(shard[-1][0], shard[-1][0])
        for ids, mask in shard:
            assert len(ids) == len(mask) == 5
            tokens += ids[mask.to_pylist()].tolist()
    encodings = reference_tokenizer(BYTE_BPE).encode_batch(
        [text for _, text in rows], add_special_tokens=False
    )
    assert len(manifest) > 8 and tokens == [
        token for encoding in encodings for token in (*encoding.ids, 0)
    ]


def test_empty_input_overwrites_existing_token_files(spark, tokenizer, tmp_path):
    for rows in ([(1, "text")], []):
        write_token_files(documents(spark, rows), str(tmp_path), tokenizer, end_id=0)
        assert read_token_files(spark, str(tmp_path)).count() == len(rows)
