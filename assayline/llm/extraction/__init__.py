"""Main-text extraction from web pages using wrappers inferred per host."""

from assayline.llm.extraction.pages import extract_main_text, infer_wrappers

__all__ = ["extract_main_text", "infer_wrappers"]
