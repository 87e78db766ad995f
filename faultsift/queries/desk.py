"""Access to the support desk tables, word lists and saved models used by the queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from faultsift.operators.boosting import BoostingSettings, TreeClassifier
from faultsift.operators.features import FeatureModel
from faultsift.operators.lexicon import Lexicon, WordListFiles
from faultsift.operators.partitioning import spread
from faultsift.operators.preprocessing import Preprocessor, WhitespaceTokenizer
from faultsift.operators.scoring import Scorer
from faultsift.operators.tfidf import TfidfModel
from faultsift.operators.word_vectors import WordVectors
from faultsift.sources import storage, tables

TFIDF = TfidfModel.KIND
WORD2VEC = WordVectors.KIND

# For comparisons and baselines: a few rounds at a high learning rate instead of a grid search
# with many rounds at low rates. Every query that uses these accepts an override as an argument.
QUICK_SETTINGS = BoostingSettings(learning_rate=0.4, rounds=12)


@dataclass(frozen=True)
class SupportDeskTables:
    """Accessors for the tables stored in one directory."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Load a table by name."""
        return tables.load(self.spark, self.folder, name)

    def texts(self, name: str, *non_null_cols: str) -> DataFrame:
        """Load a table, drop rows with nulls in `non_null_cols` and repartition for text processing."""
        df = self.table(name)
        for column in non_null_cols:
            df = df.where(col(column).isNotNull())
        return spread(df)

    def distinct_notes(self) -> DataFrame:
        """Return the non-null repair notes, deduplicated to remove re-ingested rows."""
        return self.table("repair_notes").select("note_id", "text").dropna().distinct()

    def ticket_tokens(self, *non_null_cols: str) -> DataFrame:
        """Return the tickets with a `tokens` column."""
        return self.preprocessor.with_tokens(self.texts("tickets", *non_null_cols))

    def call_tokens(self, *non_null_cols: str) -> DataFrame:
        """Return the call transcripts with a `tokens` column."""
        return self.splitter.with_tokens(self.texts("call_transcripts", *non_null_cols))

    @cached_property
    def lexicon(self) -> Lexicon:
        """The word lists and the base dictionary."""
        return Lexicon(self.table("lexicon_lines"), self.table("base_lexicon"))

    @cached_property
    def preprocessor(self) -> Preprocessor:
        """The tokenizer for raw text."""
        return Preprocessor(self.lexicon)

    @cached_property
    def splitter(self) -> WhitespaceTokenizer:
        """The tokenizer for transcripts, which are already space-delimited."""
        return WhitespaceTokenizer(self.lexicon)

    @cached_property
    def output(self) -> str:
        """A new scratch directory for query output."""
        return storage.new_scratch_path(self.spark, "query")

    def word_list_files(self) -> WordListFiles:
        """Export the word lists to the text files that the jobs read."""
        return WordListFiles.export(self.lexicon, f"{self.output}/word_lists")

    def features(self, mode: str) -> FeatureModel:
        """Load the deployed feature model for `mode`."""
        if mode == TFIDF:
            return TfidfModel(self.table("model_terms"))
        return WordVectors(self.table("word_vectors"))

    def classifier(self, mode: str) -> TreeClassifier:
        """Load the deployed classifier for `mode`."""
        return TreeClassifier(self.table("model_trees").where(col("model") == mode))

    def report_scorer(self, mode: str = TFIDF) -> Scorer:
        """Build a scorer for raw text from the deployed models."""
        return Scorer(self.preprocessor, self.features(mode), self.classifier(mode))

    def call_scorer(self, mode: str = TFIDF) -> Scorer:
        """Build a scorer for transcripts from the deployed models."""
        return Scorer(self.splitter, self.features(mode), self.classifier(mode))
