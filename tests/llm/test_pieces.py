import hashlib
import os
import random
from itertools import pairwise

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadrate.llm.piece_model import PieceModel, read_piece_model
from roadrate.llm.pieces import Decoder, PrefixTableEncoder, decode_ids, encode_texts
from roadrate.llm.queries import PIECE_MODEL_FILE, token_digests
from roadrate.session import create_local_df
from tests.llm import support
from tests.llm.support import generate_random_text, records, sample, create_texts_df
from tests.support import data_dir, rows

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
MODEL = read_piece_model(MODEL_PATH)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)
ENCODER = PrefixTableEncoder(MODEL)
DECODER = Decoder(MODEL)

EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "  lead",
        "trail  ",
        "\n",
        "a\r\n\tb",
        "\x00",
        "▁",
        "a▁▁b",
        "<s> </s> <unk> <0x41>",
        "�",
        "\ufeffx",
    ],
    *[
        "e\u0301 ﬁ Ⅷ",
        "😀👩‍👩‍👧 𠀋",
        "梦梦 日本語のテキスト",
        "مرحبا بالعالم",
        "1234567890",
        "=" * 70,
        "a" * 33,
    ],
    *["x" + " " * count + "y" for count in range(70)],
    *[" " * count for count in range(70)],
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests_match_sentencepiece(spark):
    expected = []
    for doc in sample("documents"):
        ids = REFERENCE_TOKENIZER.encode(doc["text"] or "")
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                digest(",".join(map(str, ids))),
                digest(REFERENCE_TOKENIZER.decode(ids)),
            )
        )
    assert rows(token_digests(spark, data_dir("sf0.01"))) == sorted(expected)


def test_round_trip_matches_sentencepiece_for_edge_cases_and_long_texts(spark):
    rng = random.Random(1)
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        generate_random_text(rng, 100_000),
        generate_random_text(rng, 20_000).replace(" ", ""),
    ]
    docs = support.with_conflicting_columns(
        create_texts_df(spark, texts), "token_ids", "decoded"
    )
    encoded_df = encode_texts(docs, MODEL, decode=True)
    for text, row in zip(texts, records(encoded_df, "doc_id"), strict=True):
        assert row["token_ids"] == REFERENCE_TOKENIZER.encode(text or "")
        assert (
            row["decoded"]
            == REFERENCE_TOKENIZER.decode(row["token_ids"])
            == (text or "").replace("▁", " ")
        )
    support.assert_conflicting_columns_preserved(encoded_df)


def test_invalid_utf8_becomes_replacement_character(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    malformed_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert (
        encode_texts(malformed_df, MODEL, decode=True).select("decoded").first()[0]
        == "a�b"
    )


def test_decodes_standalone_token_id_column(spark):
    id_lists = [
        REFERENCE_TOKENIZER.encode("two words"),
        None,
        [],
        [1, *REFERENCE_TOKENIZER.encode(" x"), 2],
        [None],
        [32_000],
        [-1],
    ]
    decoded_df = decode_ids(
        create_local_df(
            spark, list(enumerate(id_lists)), "n int, token_ids array<int>"
        ),
        MODEL,
    )
    assert [row["decoded"] for row in records(decoded_df, "n")] == [
        "two words",
        "",
        "",
        " x",
        " ⁇ ",
        " ⁇ ",
        " ⁇ ",
    ]


@settings(max_examples=500, deadline=None)
@given(st.text())
def test_encoder_matches_sentencepiece_for_arbitrary_text(text):
    assert ENCODER(text).tolist() == REFERENCE_TOKENIZER.encode(text)


def test_encoder_matches_sentencepiece_for_all_pieces_and_random_concatenations():
    rng, pieces = random.Random(2), list(MODEL.ids)
    for text in [*pieces, *["".join(rng.choices(pieces, k=4)) for _ in range(20_000)]]:
        assert ENCODER(text).tolist() == REFERENCE_TOKENIZER.encode(text)


def test_decoder_matches_sentencepiece_for_random_ids():
    rng = random.Random(3)
    edge_case_ids = [
        0,
        1,
        2,
        *REFERENCE_TOKENIZER.encode("  a 𠀋 é\n"),
        *[MODEL.byte_ids[byte] for byte in " é▁".encode()],
    ]
    for _ in range(20_000):
        ids = rng.choices(
            rng.choice([edge_case_ids, range(300), range(32_000)]), k=rng.randint(1, 6)
        )
        assert DECODER(ids) == REFERENCE_TOKENIZER.decode(ids), ids


def reference_bpe_merge(word: str, scores: dict[str, float]) -> list[str]:
    symbols = list(word)
    while merges := [
        (-scores[a + b], index)
        for index, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        index = min(merges)[1]
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(-3, 0)),
    st.text("ab", max_size=24),
)
def test_prefix_table_matches_reference_bpe_with_tied_and_unordered_scores(
    scores, word
):
    model = PieceModel(
        {piece: piece_id for piece_id, piece in enumerate(scores)},
        scores,
        [],
        {},
        0,
        False,
    )
    expected = [
        reference_bpe_merge(word[: end + 1], scores)[-1] for end in range(len(word))
    ]
    assert PrefixTableEncoder(model).last_tokens(word) == expected


@pytest.mark.parametrize(
    ("content", "complaint"),
    # Synthetic model files: a unigram model, one that collapses whitespace, and one without byte pieces.
    [
        (b"\x12\x02\x18\x01", "no BPE"),
        (b"\x12\x02\x18\x02", "normalizes"),
        (b"\x12\x02\x18\x02\x1a\x02 \x00", "byte"),
    ],
)
def test_rejects_unsupported_models(tmp_path, content, complaint):
    (tmp_path / "other.model").write_bytes(content)
    with pytest.raises(ValueError, match=complaint):
        read_piece_model(str(tmp_path / "other.model"))
