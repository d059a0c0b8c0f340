"""Retrieval and chat queries: laws, approximate recall, and brute-force scoring."""

import re
import unicodedata

import numpy as np
import pytest
from fleetspark.retrieval import chat
from tests.oracle import data_dir


def _tokens(text):
    if text is None:
        return set()
    return set(re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", text).lower()))


def test_offline_generator_answers_from_context():
    prompt = [{"role": "system", "content": "Context:\nPassage: first\nPassage: second\n"},
              {"role": "user", "content": "why?"}]
    assert chat.offline_generator([prompt]) == ["first"]
