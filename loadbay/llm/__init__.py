"""Prepare text corpora for language-model training: filtering, deduplication, scoring, search and mixing.

The rest of loadbay does not depend on this subpackage. See ``README.md`` in this directory for documentation.
"""
