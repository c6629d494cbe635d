"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th he in er an re on at ing wh ble sh".split(),
    "de": "sch ung keit ver ge ä ü ß pf tz lich ein".split(),
    "fr": "eau que oi è é ç ment aux eux elle ier ê".split(),
}
# Column names that the operators use for outputs and intermediate results.
CONFLICTING_COLUMNS = (
    "n_words score labels fingerprint component_id n_tokens token_ids decoded n_lines n_dropped size target taken "
    "rejected_by lang_pred key node root salt _salt _slice position copy weight dropped version rule finish "
    "row item queue hash count"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "one two three",
    "  Leading and  doubled   spaces ",
    "a\x00b \x1c\x1f \x85 no break line　wide",
    "It's THEY'LL we'Re 'd '' 12345 3.14 ½ ² ① _x_",
    "İstanbul ΟΔΟΣ ǅ ẞ Å é ́ ﬁ Ａ",
    "日本語のテキスト 한국어 한 русский עב",
    "\U0001f469‍\U0001f467 \U0001fae9 \U000e0001 �",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x0A> </w> x</w>",
    "▁ ▁▁marked▁words ▁",
    "a" * 301 + " " + "ha" * 200 + " " + "!" * 97 + " " * 70 + "end",
    "line one\r\nline one\r\n\nline one\n\n# | <b> $5 & 10% *",
]


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate deterministic synthetic text with one sentence of up to 12 words per line."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def documents(spark, texts, ids=None, langs=None, sources=None, partitions=3):
    """Create a multi-partition documents DataFrame, with sequential ids from 0 unless ``ids`` is given."""
    num_docs = len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    rows = zip(
        ids or range(num_docs),
        texts,
        langs or ["en"] * num_docs,
        sources or ["web"] * num_docs,
        lengths,
        strict=True,
    )
    return table(spark, SCHEMA, rows).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_document_texts(data_dir: str) -> list:
    return (
        pq.read_table(Path(data_dir) / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def collect_sorted_by_id(df) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
