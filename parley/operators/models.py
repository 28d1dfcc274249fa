"""Remote model operators: text encoders and chat completions.

A client is created once per task from a picklable factory, so credentials
are read on the executor and never enter a column.  Every remote call runs
inside one ``mapInPandas`` stage; a failed call becomes an ``error`` value on
its row instead of failing the job.  Rows whose input is null or empty make
no call at all.

Two providers need no network:

* ``hashing`` encoder: feature hashing of words and character trigrams into a
  fixed number of dimensions, L2-normalised.  Deterministic and cheap; useful
  as a baseline encoder and in tests.
* ``offline`` chat model: a deterministic stand-in whose reply depends on the
  whole prompt.  It exists so that jobs can be run and tested without a
  model service; it does not produce meaningful text.

``openai`` speaks the public OpenAI-compatible HTTP API for both.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import time
import urllib.request
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sampling defaults of the article rewrite: temperature and output token cap.
DEFAULT_TEMPERATURE = 0.8
DEFAULT_MAX_TOKENS = 8096


# ---------------------------------------------------------------- encoders
_WORD = re.compile(r"\w+", re.UNICODE)
# Words and trigrams whose places an encoder remembers.
KNOWN_TOKENS = 100_000


class HashingEncoder:
    """Feature-hashing text encoder (words and character trigrams)."""

    def __init__(self, dim: int = 32):
        self.dim = dim

        self._places = lru_cache(maxsize=KNOWN_TOKENS)(self._place)

    def _place(self, token: str) -> int:
        """The token's dimension, plus ``dim`` if it counts as negative."""
        digest = hashlib.blake2b(token.encode("utf-8"), digest_size=8).digest()
        value = int.from_bytes(digest, "little")
        return value % self.dim + (0 if (value >> 63) & 1 else self.dim)

    def _sums(self, tokens: list[str]) -> np.ndarray:
        counts = np.bincount(np.fromiter(map(self._places, tokens), np.int64, len(tokens)), minlength=2 * self.dim)
        return (counts[:self.dim] - counts[self.dim:]).astype(np.float64)

    def embed(self, texts: list[str]) -> list[list[float]]:
        out = []
        for text in texts:
            lowered = text.lower()
            padded = f"  {lowered}  "
            vec = self._sums(["w:" + word for word in _WORD.findall(lowered)]) + 0.5 * self._sums(
                ["c:" + padded[i:i + 3] for i in range(len(padded) - 2)])
            n = float(np.sqrt(np.sum(vec * vec)))
            if n > 0:
                vec = vec / n
            out.append(vec.astype(np.float32).tolist())
        return out


class OpenAICompatibleEncoder:
    """Embeddings over the OpenAI-compatible HTTP API."""

    def __init__(self, model: str, base_url: str, key_env: str, timeout: float = 60.0):
        self.model, self.base_url, self.key_env, self.timeout = model, base_url, key_env, timeout

    def embed(self, texts: list[str]) -> list[list[float]]:
        body = _post_json(f"{self.base_url}/embeddings", {"model": self.model, "input": texts},
                          self.key_env, self.timeout)
        return [item["embedding"] for item in sorted(body["data"], key=lambda d: d["index"])]


@dataclass(frozen=True)
class EncoderFactory:
    """Picklable recipe for an encoder client; ``name`` is stored with vectors."""

    provider: str = "hashing"
    model: str = "hashing-32"
    dim: int = 32
    base_url: str = "https://api.openai.com/v1"
    key_env: str = "OPENAI_API_KEY"

    def __post_init__(self):
        if self.provider not in ("hashing", "openai"):
            raise ValueError(f"unknown encoder provider {self.provider!r}")

    @property
    def name(self) -> str:
        return self.model

    def __call__(self):
        if self.provider == "hashing":
            return HashingEncoder(self.dim)
        return OpenAICompatibleEncoder(self.model, self.base_url, self.key_env)


def embed_column(df: DataFrame, text_col: str, encoder: EncoderFactory,
                 out_col: str = "embedding", batch_size: int = 64) -> DataFrame:
    """Add ``out_col`` (array<float>) holding the encoder's vector of ``text_col``.

    Each row's text is sent once; callers de-duplicate texts first when the
    same text occurs on many rows.  Null or empty texts get a null vector and
    make no call.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.FloatType()))])

    def run(batches):
        client = encoder()
        for pdf in batches:
            if len(pdf) == 0:
                continue
            texts = pdf[text_col].tolist()
            todo = [i for i, t in enumerate(texts) if isinstance(t, str) and t != ""]
            vectors = [None] * len(texts)
            for start in range(0, len(todo), batch_size):
                idx = todo[start:start + batch_size]
                for i, vec in zip(idx, client.embed([texts[i] for i in idx])):
                    vectors[i] = [float(x) for x in vec]
            pdf[out_col] = vectors
            yield pdf

    return df.mapInPandas(run, schema)


# ------------------------------------------------------------ chat models
class Conversation(list):
    """The messages of a conversation that goes on.

    The first ``settled`` ones never change again, so a client may keep what
    it has worked out for them.  Later ones are only there for one call.
    """

    settled = 0


class OfflineChatModel:
    """Deterministic stand-in for a chat model (no network, not a real model).

    The reply names the model and a digest of every message, so any change of
    prompt, history or parameters changes the reply.  ``rule``, a function of
    the last message, or ``talk``, a function of all messages, replies instead
    where a job needs replies of some form.
    """

    def __init__(self, model: str, fail_marker: str | None = None, rule=None, talk=None):
        self.model = model
        self.fail_marker = fail_marker
        self.rule = rule
        self.talk = talk
        self._conversation, self._n_read, self._read = None, 0, None

    def _digest(self, messages: list[dict], params: dict) -> str:
        """Digest of the messages' and parameters' JSON text; settled messages are read once."""
        settled = getattr(messages, "settled", 0)
        if messages is not self._conversation or settled < self._n_read:
            self._conversation, self._n_read, self._read = messages, 0, hashlib.sha256(b"[")

        def read(digest, first: int, last: int) -> None:
            for i in range(first, last):
                text = json.dumps(messages[i], ensure_ascii=False, sort_keys=True)
                digest.update(((", " if i else "") + text).encode("utf-8"))

        read(self._read, self._n_read, settled)
        self._n_read = settled
        digest = self._read.copy()
        read(digest, settled, len(messages))
        digest.update(("]" + json.dumps(params, sort_keys=True)).encode("utf-8"))
        return digest.hexdigest()[:16]

    def complete(self, messages: list[dict], **params) -> str:
        if self.fail_marker and self.fail_marker in json.dumps(messages, ensure_ascii=False, sort_keys=True):
            raise RuntimeError("stand-in model refused the prompt")
        if self.talk:
            return self.talk(messages)
        if self.rule:
            return self.rule(messages[-1]["content"])
        digest = self._digest(messages, params)
        last = messages[-1]["content"] if messages else ""
        words = len((last or "").split())
        return f"[{self.model} reply {digest}; {words} words in]"


class OpenAICompatibleChat:
    """Chat completions over the OpenAI-compatible HTTP API."""

    def __init__(self, model: str, base_url: str, key_env: str, timeout: float = 60.0):
        self.model, self.base_url, self.key_env, self.timeout = model, base_url, key_env, timeout

    def complete(self, messages: list[dict], **params) -> str:
        body = _post_json(f"{self.base_url}/chat/completions",
                          {"model": self.model, "messages": messages, **params},
                          self.key_env, self.timeout)
        return first_choice_text(body)


def first_choice_text(body: dict) -> str:
    """The text of a completion's first choice."""
    return body["choices"][0]["message"]["content"]


COMPLETION_BODY = T.StructType([T.StructField("choices", T.ArrayType(T.StructType([
    T.StructField("message", T.StructType([T.StructField("role", T.StringType()),
                                           T.StructField("content", T.StringType())]))])))])


def first_choice_col(body_json) -> "F.Column":
    """Text of the first choice of a completion body stored as JSON text."""
    c = F.col(body_json) if isinstance(body_json, str) else body_json
    return F.get(F.from_json(c, COMPLETION_BODY)["choices"], 0)["message"]["content"]


def _post_json(url: str, payload: dict, key_env: str, timeout: float) -> dict:
    key = os.environ.get(key_env)
    if not key:
        raise RuntimeError(f"environment variable {key_env} is not set on the executor")
    request = urllib.request.Request(
        url, data=json.dumps(payload).encode("utf-8"),
        headers={"Content-Type": "application/json", "Authorization": f"Bearer {key}"})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return json.loads(response.read().decode("utf-8"))


PROVIDERS = ("offline", "openai")


@dataclass(frozen=True)
class ModelFactory:
    """Picklable recipe for a chat client plus its sampling parameters."""

    provider: str = "offline"
    model: str = "offline-chat"
    temperature: float = DEFAULT_TEMPERATURE
    max_tokens: int = DEFAULT_MAX_TOKENS
    base_url: str = "https://api.openai.com/v1"
    key_env: str = "OPENAI_API_KEY"
    retries: int = 0
    backoff_seconds: float = 1.0
    options: tuple = field(default_factory=tuple)

    def __post_init__(self):
        if self.provider not in PROVIDERS:
            raise ValueError(f"unknown model provider {self.provider!r}; "
                             f"choose one of {', '.join(PROVIDERS)}")

    def __call__(self):
        if self.provider == "offline":
            return OfflineChatModel(self.model, **dict(self.options))
        return OpenAICompatibleChat(self.model, self.base_url, self.key_env)

    @property
    def params(self) -> dict:
        return {"temperature": self.temperature, "max_tokens": self.max_tokens}


def _as_messages(value) -> list[dict] | None:
    if value is None:
        return None
    if isinstance(value, str):
        return None if value == "" else [{"role": "user", "content": value}]
    turns = [{"role": t["role"], "content": t["content"]} for t in value]
    return turns or None


def complete(df: DataFrame, prompt_col: str, model: ModelFactory,
             out_col: str = "response", error_col: str = "error") -> DataFrame:
    """Add the model's reply to ``prompt_col`` and an error message per row.

    ``prompt_col`` is a string (sent as one user turn) or an array of
    ``struct<role, content>`` turns.  A null or empty prompt makes no call and
    gives null reply and null error; white space alone is sent.  Each prompt is
    one call; a failed one is recorded in ``error`` with a null reply, after as
    many further attempts as the factory's ``retries`` allow (none by default).
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.StringType()),
                                              T.StructField(error_col, T.StringType())])
    params = model.params

    def run(batches):
        client = model()
        for pdf in batches:
            if len(pdf) == 0:
                continue
            replies, errors = [], []
            for value in pdf[prompt_col].tolist():
                messages = _as_messages(value)
                if messages is None:
                    replies.append(None)
                    errors.append(None)
                    continue
                reply, error = None, None
                for attempt in range(model.retries + 1):
                    try:
                        reply, error = client.complete(messages, **params), None
                        break
                    except Exception as exc:  # a failed call is data, not a job failure
                        error = f"{type(exc).__name__}: {exc}"
                        if attempt < model.retries and model.backoff_seconds:
                            time.sleep(model.backoff_seconds * (2 ** attempt))
                replies.append(reply)
                errors.append(error)
            pdf[out_col] = pd.Series(replies, dtype="object")
            pdf[error_col] = pd.Series(errors, dtype="object")
            yield pdf

    return df.mapInPandas(run, schema)
