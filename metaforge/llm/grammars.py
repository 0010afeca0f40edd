"""Probabilistic automata inferred from example strings.

The examples form a prefix tree. States whose continuations don't differ by more than
chance are merged (the Alergia method), which leaves a small automaton that gives every
string a likelihood, also ones of other lengths and letters than the examples.
"""

from __future__ import annotations

import math

#: Probability given to a character that a state has never been followed by.
UNSEEN = 1e-4


class Automaton:
    """``counts[state]`` has how often each character followed, and ``""`` how often the string ended."""

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.counts: list[dict[str, int]] = [{}]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        for example in examples:
            state = 0
            for character in example:
                self._count(state, character, 1)
                if character not in self.next[state]:
                    self.next[state][character] = len(self.next)
                    self.next.append({})
                    self.counts.append({})
                state = self.next[state][character]
            self._count(state, "", 1)
        self._merge_states()
        self.logs = [
            {c: math.log(n / total) for c, n in counts.items()} if (total := sum(counts.values())) else {}
            for counts in self.counts
        ]

    def _count(self, state: int, character: str, n: int) -> None:
        self.counts[state][character] = self.counts[state].get(character, 0) + n

    def _merge_states(self) -> None:
        """Settle the states from the root on: each is merged into a settled one or settles itself."""
        settled = [0]
        while True:
            border = [(s, c) for s in settled for c in sorted(self.next[s]) if self.next[s][c] not in settled]
            if not border:
                return
            parent, character = border[0]
            state = self.next[parent][character]
            for other in settled:
                if self._alike(other, state):
                    self.next[parent][character] = other
                    self._fold(other, state)
                    break
            else:
                settled.append(state)

    def _alike(self, one: int, other: int) -> bool:
        """Whether two states and all that follows them agree within the Hoeffding bound."""
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.counts[a].values()), sum(self.counts[b].values())
            allowed = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if allowed < 1:
                for c in self.counts[a].keys() | self.counts[b].keys():
                    if abs(self.counts[a].get(c, 0) / n - self.counts[b].get(c, 0) / m) > allowed:
                        return False
            pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[b] if c in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            for c, n in self.counts[b].items():
                self._count(a, c, n)
            for c, following in self.next[b].items():
                if c in self.next[a]:
                    pairs.append((self.next[a][c], following))
                else:
                    self.next[a][c] = following

    def score(self, text: str) -> float:
        """Mean log-likelihood of a string's characters and its end."""
        return self.scores(text, [0])[0]

    def scores(self, text: str, starts: list[int]) -> list[float]:
        """The score of the text from each start to its end.

        Ways through the automaton soon meet, and are followed on only once. So the cost grows
        with the text's length, not with its square, however many starts there are."""
        unseen, end, known = math.log(UNSEEN), len(text), {}
        for start in sorted(starts, reverse=True):
            at, state, way = start, 0, []
            while at < end and (at, state) not in known:
                character = text[at]
                way.append((at, state, self.logs[state].get(character, unseen)))
                at, state = at + 1, self.next[state].get(character, 0)
            total = known[at, state] if at < end else self.logs[state].get("", unseen)
            for at, state, log in reversed(way):
                total += log
                known[at, state] = total
            known[start] = total / (end - start + 1)
        return [known[start] for start in starts]
