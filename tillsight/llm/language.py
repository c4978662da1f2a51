"""Tell a text's language by how well each language's own text compresses it.

Every language has a dictionary: raw text of that language, which the Zstandard
compressor may refer back to. A text shares words and word parts with the
dictionary of its own language and comes out smallest there. Where the two
smallest results are nearly the same, the prediction is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ranking import rank_within

# Bounds of the training sample of each language: documents, and characters taken from
# the middle of each. Short passages from many documents keep any one document, and
# boilerplate, from weighing much.
SAMPLE_DOCUMENTS = 1000
PASSAGE_CHARACTERS = 100
# Share of its compressed size that the second language must cost more.
MARGIN = 0.01
# Texts of fewer bytes are compressed with more effort, as each byte matters there.
SHORT_TEXT = 600
UNKNOWN = "und"
OTHER_CHARACTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> str:
    """The text's words in lower case, without digits, marks and line breaks."""
    return OTHER_CHARACTERS.sub(" ", text).lower()


def language_dictionaries(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    documents: int = SAMPLE_DOCUMENTS,
    characters: int = PASSAGE_CHARACTERS,
) -> dict[str, bytes]:
    """A dictionary for each language among ``labelled``, the most frequent language first.

    Rows without text or language don't count. The documents are chosen by a hash
    of their ids, so equal input gives equal dictionaries.
    """
    rows = labelled.select(labelled[id_column].alias("id"), labelled[text_column].alias("text"), labelled[language_column].alias("lang"))
    rows = rows.where("lang IS NOT NULL AND length(text) > 0")
    begin = F.greatest(F.lit(1), ((F.length("text") - characters) / 2).cast("int"))
    passages = rows.select("id", "lang", F.substring("text", begin, F.lit(characters)).alias("passage"))
    languages = [r[0] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    chosen = rank_within(passages, ["lang"], [F.xxhash64("id"), F.col("id"), F.col("passage")], documents)
    found: dict[str, list[str]] = {lang: [] for lang in languages}
    for row in chosen.orderBy("lang", "rank").select("lang", "passage").collect():
        found[row["lang"]].append(letters(row["passage"]))
    return {lang: " ".join(passages).encode() for lang, passages in found.items()}


class Classifier:
    """Compressors of all languages, built once per task."""

    def __init__(self, dictionaries: dict[str, bytes]):
        import zstandard

        self.languages = list(dictionaries)
        self.compressors = []
        for level in (3, 19):
            held = [zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for d in dictionaries.values()]
            for d in held:
                d.precompute_compress(level=level)
            self.compressors.append([zstandard.ZstdCompressor(level=level, dict_data=d, write_content_size=False, write_dict_id=False) for d in held])

    def sizes(self, text: str) -> list[int]:
        """Compressed size of the whole text in each language."""
        data = letters(text).encode()
        return [len(c.compress(data)) for c in self.compressors[len(data) < SHORT_TEXT]]

    def predict(self, text: str | None, margin: float) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the margin is too narrow to rely on."""
        if not text or not self.languages or not any(c.isalpha() for c in text):
            return UNKNOWN, 0.0, True
        sizes = self.sizes(text)
        first = min(range(len(sizes)), key=sizes.__getitem__)
        second = min((s for k, s in enumerate(sizes) if k != first), default=2 * sizes[first])
        lead = (second - sizes[first]) / second
        return self.languages[first], min(1.0, 0.5 + 5 * lead), lead < margin


def identify(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    id_column: str = "doc_id",
    text_column: str = "text",
    margin: float = MARGIN,
) -> DataFrame:
    """(id, lang_pred, score, rejected) of every document, from its whole text alone.

    Null texts and texts without letters are ``und`` with score 0. Where margins
    are narrow the best language is still named, and ``rejected`` is true; equal
    sizes go to the more frequent language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(shared.value)
        for batch in batches:
            found = [classifier.predict(t.as_py(), margin) for t in batch.column(1)]
            columns = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "lang_pred", "score", "rejected"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(classify, f"id {id_type}, lang_pred string, score double, rejected boolean")
