"""Small synthetic test corpora, including deliberate edge cases."""

import os
import random
from functools import cache

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tabwright.runtime import create_local_df

SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "one",
    "  Two  spaces,  a no-break space  and\x0bmore \n\n lines \n x ",
    "it's they'll 's 12 345 <|endoftext|> <s> a\x00b",
    "e ́ é é ΟΔΟΣ İ ß 漢字 か 한 😀 \U0001f9ec 　 x \u0085 y",
]


def generate_text(
    n_words,
    seed=0,
    syllables=("ka", "lo", "mi", "nu", "pe", "ra", "so", "ti", "vu", "we"),
):
    """Generate text from a synthetic vocabulary large enough that two texts rarely share a phrase."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(spark, texts):
    """Create a multi-partition DataFrame of documents with sequential ids starting at 0."""
    return create_local_df(spark, enumerate(texts), SCHEMA).repartition(3)


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with an operator's internal or output columns."""
    return df.withColumns(
        {name: lit("extra") for name in (*names, "row", "_span", "_group", "a.b")}
    )


def reference_token_ids(file, texts, eos_id):
    """Encode each full text directly with the tokenizers library and append ``eos_id``."""
    return [
        [
            *_load_tokenizer(file).encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]
        for text in texts
    ]


@cache
def _load_tokenizer(file):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    tokenizer.encode_special_tokens = True
    return tokenizer
