"""Synthetic test documents and naive reference implementations."""

import random
import re

from tokenizers import Tokenizer

from newsloom.llm.vocabularies import BYTE_BPE, resolve_tokenizer_path
from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "_key block digest key Lane length number offset piece place rank repeat row rows_before Score shard size sketch "
    "slice slot text_key turn weight n_tokens ids payload original word run n leaf root proof tree index range start "
    "bytes Removed kept spans share"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "It's  spaced \n\n out,\tisn't it? ",
    "wide  spaces  　\n and\u0085 é ß \x1c \x00 end",
    "雪が降る 😀😀 𝔘𝔫𝔦 İstanbul",
    "the spelling <|endoftext|> of a special token, <s> and ▁ too",
    "x" * 3000,
]


def prose(rng: random.Random, n_words: int) -> list[str]:
    syllables = ["an", "the", "or", "ing", "st", "re", "ly", "tion", "ble", "en"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def make_long_text(n_words: int = 60_000) -> str:
    return " ".join(prose(random.Random(n_words), n_words))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS],
        "7 AS `odd.name`",
        "8 AS `odd``name`",
    )


def documents(spark, records):
    """Build a ``DOCUMENTS_SCHEMA`` DataFrame and add conflicting columns. Records may omit trailing fields."""
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, records))


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_token_ids(
    texts, eos_id: int, tokenizer_name: str = BYTE_BPE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def sort_records(records) -> list:
    """Sort records with nulls first, matching the order of ``tests.support.rows``."""
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
