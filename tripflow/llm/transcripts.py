"""Chat turns from raw transcripts.

A transcript is plain text in which speaker markers come in many styles, or are
missing. A hidden Markov model recovers who speaks: its states are the roles,
each at the first or a later line of a turn, and a line shows a marker class and
a length class. Viterbi gives the likeliest roles of a whole transcript, and the
turns are then rendered in one canonical form.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import ship_package

ROLES = ("system", "user", "assistant")
#: Speaker labels that name a role. Any other label counts by the order of its first appearance.
LABELS = {
    "system": ("system", "instructions", "context", "setup"),
    "user": ("user", "human", "q", "question", "customer", "prompt", "me"),
    "assistant": ("assistant", "ai", "bot", "a", "answer", "agent", "response", "model"),
}
ROLE_OF_LABEL = {label: role for role, labels in LABELS.items() for label in labels}
MARKER = regex.compile(r"\s*[\[(<*_#>\-]*\s*(\p{L}[\p{L}\d]{0,19})\s*[\])>*_]*\s*(?::|>|\]|\|)[*_]*\s*")
#: Marker classes: none, the three roles, first, second and later other speakers.
MARKERS, LENGTHS = 7, 5
STATES = 2 * len(ROLES)
#: Transcripts the model is counted on.
SAMPLE = 5000


def observations(lines: list[str]) -> tuple[np.ndarray, list[int]]:
    """Marker class and length class of each line, and where its text starts after the marker."""
    speakers: dict[str, int] = {}
    shown, starts = np.zeros((len(lines), 2), int), []
    for i, line in enumerate(lines):
        marker = MARKER.match(line)
        start = 0
        if marker:
            label = marker[1].lower()
            role = ROLE_OF_LABEL.get(label)
            shown[i, 0] = 1 + ROLES.index(role) if role else 4 + min(2, speakers.setdefault(label, len(speakers)))
            start = marker.end()
        starts.append(start)
        words = len(line.split())
        shown[i, 1] = 0 if not words else 1 if words < 8 else 2 if words < 25 else 3 if words < 60 else 4
    return shown, starts


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities: first state, next state, and what each state shows."""

    first: np.ndarray
    following: np.ndarray
    markers: np.ndarray
    lengths: np.ndarray

    def states(self, shown: np.ndarray) -> np.ndarray:
        """The likeliest state of every line (Viterbi)."""
        emitted = self.markers[:, shown[:, 0]].T + self.lengths[:, shown[:, 1]].T
        best, back = self.first + emitted[0], np.zeros(emitted.shape, np.int8)
        for i in range(1, len(emitted)):
            paths = best[:, None] + self.following
            back[i] = paths.argmax(0)
            best = paths.max(0) + emitted[i]
        path = np.empty(len(emitted), int)
        path[-1] = best.argmax()
        for i in range(len(emitted) - 1, 0, -1):
            path[i - 1] = back[i, path[i]]
        return path


def count_model(examples: list[tuple[str, list[str]]]) -> RoleModel:
    """Count the model on transcripts whose role per line is known; a role is prefixed by ``+`` where a turn starts."""
    first, following = np.full(STATES, 0.5), np.full((STATES, STATES), 0.05)
    markers, lengths = np.full((STATES, MARKERS), 0.5), np.full((STATES, LENGTHS), 0.5)
    first[1::2] = 1e-6
    for role in range(len(ROLES)):
        # A later line continues the turn of the same role only.
        following[:, 2 * role + 1] = 1e-9
        following[2 * role:2 * role + 2, 2 * role + 1] = 0.05
    for text, roles in examples:
        states = [2 * ROLES.index(r.lstrip("+")) + (r[0] != "+") for r in roles]
        shown, _ = observations(text.split("\n"))
        first[states[0]] += 1
        np.add.at(following, (states[:-1], states[1:]), 1)
        np.add.at(markers, (states, shown[:, 0]), 1)
        np.add.at(lengths, (states, shown[:, 1]), 1)
    log = lambda counts: np.log(counts / counts.sum(-1, keepdims=True))
    return RoleModel(log(first), log(following), log(markers), log(lengths))


def fit_role_model(transcripts: DataFrame, may_learn: Column) -> RoleModel:
    """Count the model on a bounded sample of labelled ``transcripts`` (``conv_id``, ``transcript``, ``line_roles``)."""
    rows = (transcripts.where(may_learn & F.col("transcript").isNotNull() & (F.size("line_roles") > 0))
            .orderBy(F.xxhash64("conv_id"), "conv_id").select("transcript", "line_roles").limit(SAMPLE).collect())
    return count_model([(r.transcript, r.line_roles) for r in rows])


def parse(text: str, model: RoleModel) -> list[tuple[str, str]]:
    """The turns of a transcript as pairs of role and text. Text without any word has none."""
    lines = text.split("\n")
    if not text.strip():
        return []
    shown, starts = observations(lines)
    turns: list[tuple[str, list[str]]] = []
    for line, start, marker, state in zip(lines, starts, shown[:, 0], model.states(shown)):
        opens = state % 2 == 0
        content = line[start:] if opens and marker else line
        if opens or not turns:
            turns.append((ROLES[state // 2], [content]))
        else:
            turns[-1][1].append(content)
    return [(role, "\n".join(content).strip()) for role, content in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """Canonical form of a conversation; control marks within a text are broken up."""
    return "".join(f"<|im_start|>{role}\n{text.replace('<|', '< |')}<|im_end|>\n" for role, text in turns)


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Roles, turn texts and the canonical text of every transcript (``conv_id``, ``transcript``).

    A null or blank transcript has no turns and an empty canonical text.
    """
    ship_package(transcripts.sparkSession)

    @F.pandas_udf("roles array<string>, texts array<string>, canonical string")
    def parsed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            turns = [parse(t or "", model) for t in texts]
            yield pd.DataFrame({"roles": [[r for r, _ in t] for t in turns], "texts": [[x for _, x in t] for t in turns],
                                "canonical": [render(t) for t in turns]})

    return transcripts.select("conv_id", parsed("transcript").alias("p")).select("conv_id", "p.*")
