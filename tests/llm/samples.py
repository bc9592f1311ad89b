"""Small synthetic test corpora generated from random syllables."""

import random

from pyspark.sql.functions import lit

from stayscope.sources.tables import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": "th wh sh ing ed er ly ough ea ck st nd".split(),
    "south": "ción ñ ll rr os as ue ía ado ez qui ja".split(),
    "east": "ка ни ло ст ов ый пр же чт ого ть ми".split(),
}

# Names that collide with the operators' internal columns or need quoting in SQL.
CLASHING_COLUMNS = (
    "doc key hash _doc _own _OTHER _decision _result _copies digest place line start end origin "
    "draw size threshold epochs fingerprint first root cell a.b `"
).split()


def generate_text(seed, n_words, lang="north"):
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark, rows):
    """Build a DataFrame from texts (numbered from 0) or (doc_id, text, lang, source) tuples."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_small_df(
        spark,
        [(*row, row[1] and len(row[1]) or 0) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )


def with_clashing_columns(docs_df):
    return docs_df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_columns_passed_through(rows):
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
