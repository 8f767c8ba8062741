"""Preparing text corpora for training language models: filtering, deduplication, mixing, encoding and packing."""

from pointshoal.llm.embedding_dedup import embedding_near_duplicates
from pointshoal.llm.infilling import Sentinels, fill_in_middle, restored_text
from pointshoal.llm.language_id import LanguageModel, identify_language
from pointshoal.llm.line_dedup import drop_repeated_lines
from pointshoal.llm.mixing import mix_documents, mix_sources
from pointshoal.llm.packing import pack_pieces, packed_sequences
from pointshoal.llm.quality_classifier import QualityClassifier, score_quality
from pointshoal.llm.quality_rules import Rule, apply_quality_rules, profile_rules
from pointshoal.llm.secret_formats import learn_formats
from pointshoal.llm.secret_scan import scan_secrets
from pointshoal.llm.sentence_pieces import decode_pieces, encode_pieces
from pointshoal.llm.spelling import group_spelling_variants, word_occurrences
from pointshoal.llm.text_dedup import drop_near_duplicates, jaccard_join
from pointshoal.llm.tokens import token_pieces
from pointshoal.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)

__all__ = [
    "LanguageModel",
    "QualityClassifier",
    "Rule",
    "Sentinels",
    "apply_quality_rules",
    "decode_pieces",
    "deduplicate_archives",
    "drop_near_duplicates",
    "drop_repeated_lines",
    "embedding_near_duplicates",
    "encode_pieces",
    "fill_in_middle",
    "group_spelling_variants",
    "identify_language",
    "jaccard_join",
    "learn_formats",
    "mix_documents",
    "mix_sources",
    "pack_pieces",
    "packed_sequences",
    "profile_rules",
    "read_archives",
    "resolve_revisits",
    "restored_text",
    "scan_secrets",
    "score_quality",
    "token_pieces",
    "word_occurrences",
    "write_archives",
]
