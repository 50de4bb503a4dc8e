"""Small synthetic corpora for the tests."""

import random
import re
from itertools import accumulate

from pyarrow import Table
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelstrata.llm.corpus import SCHEMAS
from reelstrata.llm.words import WORD_PATTERN

_SYLLABLES = {
    "north": "ka ri to ne su ma lo vi pe ju ha ni".split(),
    "south": "bré ço du gão zé qua fi sho wy xa ðe ób".split(),
    "east": "жа ли мо ну сё ты фе хо це чу ща бы".split(),
}


class TextGenerator:
    """Generate text in a synthetic language with Zipf-like word frequencies."""

    def __init__(self, language="north", seed=0):
        vocab_rng = random.Random(language)
        self._words = [
            "".join(
                vocab_rng.choices(
                    _SYLLABLES[language], k=1 + min(rank.bit_length() // 3, 3)
                )
            )
            for rank in range(4000)
        ]
        self._cumulative = list(accumulate(1 / (rank + 3) for rank in range(4000)))
        self._random = random.Random(seed)

    def words(self, n_words):
        return self._random.choices(
            self._words, cum_weights=self._cumulative, k=n_words
        )

    def text(self, n_words):
        return " ".join(self.words(n_words))


def table(spark, schema, rows, n_partitions=2):
    """Create a DataFrame from tuples. `schema` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    arrow_table = Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(n_partitions)


def document(doc_id, text, lang="north", source="web"):
    return (doc_id, text, lang, source, None if text is None else len(text))


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with IDs starting at 0."""
    return table(
        spark, "documents", [document(*id_and_text) for id_and_text in enumerate(texts)]
    )


def make_edge_case_documents(first_id=9000):
    """Return rows with nulls in every column, empty, blank and very long texts, and a duplicate."""
    generator = TextGenerator(seed=first_id)
    texts = [None, "", " \t\r\n\x0b\x0c", "One", "ÉA b\N{NO-BREAK SPACE}C 🙂\0"]
    texts += ["x" * 70_000, generator.text(60_000)]
    rows = [document(first_id + n, text) for n, text in enumerate(texts)]
    duplicate = document(first_id + 20, generator.text(40))
    missing_metadata = document(first_id + 21, generator.text(40), None, None)
    return [
        *rows,
        duplicate,
        duplicate,
        missing_metadata,
        document(None, generator.text(40)),
    ]


def reference_tokenize(text):
    """Split the text on whitespace, lowercasing ASCII letters only."""
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
