"""A word-level BPE tokenizer compiled into finite-state transducers.

Two deterministic transducers replace the tokenizer's regular expression and
its merge loop:

* ``split_words`` runs an eight-state automaton over byte classes that marks
  where words start.  The stream is cut into chunks; every chunk gets its
  state map (entry state -> exit state), the maps are composed by a parallel
  prefix scan, and each chunk is then run once from its true entry state.
* ``MergeTransducer`` reads the bytes of a word.  A state holds what BPE still
  needs to know about the prefix read: for each suffix that may grow into a
  longer token, the token before it and the token count there.  A transition
  is annotated with the tokens it adds (possibly negative: a merge can take
  back an earlier cut), so the annotations along a word sum to its token
  count.  Transitions are compiled when first met and kept in hash tables,
  which all words of a slice then walk in step.

BPE codes any run of its own output back to the same run, so the last token
of a prefix is the one token whose seam with the prefix before it no merge
crosses; ``Merges.seam_holds`` decides that from the merge ranks.

Characters above U+024F, special tokens and the few characters that lower to
something longer are coded by the tokenizer library, one blank-separated piece
at a time, so results equal the library's for every text.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Sequence
from itertools import chain

import numpy as np

from costforest.llm.batches import keep_tables

SAFE = 0x250
BLANK, LETTER, NUMBER, OTHER, QUOTE, SHORT, NEEDS_E, NEEDS_L, LETTER_E, TAIL = range(10)
CLASSES = 10
IN_BLANK, IN_LETTERS, IN_NUMBER, IN_OTHER, AT_QUOTE, WANT_E, WANT_L, CLOSED = range(8)
#: Outputs of the word splitter.
HERE, BEFORE = 1, 2
CHUNK = 128
#: States above which the compiled transitions are dropped and built anew (about 100 MB).
MAX_STATES = 1 << 18


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and output by ``state * CLASSES + class``."""
    letters = {LETTER, SHORT, NEEDS_E, NEEDS_L, LETTER_E}
    go = np.zeros(8 * CLASSES, np.uint8)
    out = np.zeros(8 * CLASSES, np.uint8)

    def plain(state: int, c: int) -> tuple[int, int]:
        if c == BLANK:
            return IN_BLANK, 0
        if c in letters:
            return IN_LETTERS, 0 if state == IN_LETTERS else HERE
        if c == NUMBER:
            return IN_NUMBER, HERE
        if state == IN_OTHER:
            return IN_OTHER, 0
        return (AT_QUOTE if c == QUOTE else IN_OTHER), HERE

    for state in range(8):
        for c in range(CLASSES):
            if c == TAIL:
                to, said = state, 0
            elif state == AT_QUOTE and c == SHORT or state == WANT_E and c == LETTER_E or state == WANT_L and c == NEEDS_L:
                to, said = CLOSED, 0
            elif state == AT_QUOTE and c in (NEEDS_E, NEEDS_L):
                to, said = (WANT_E if c == NEEDS_E else WANT_L), 0
            elif state == AT_QUOTE:
                to, said = plain(IN_OTHER, c)
            elif state in (WANT_E, WANT_L):
                to, said = plain(IN_LETTERS, c)
                said |= BEFORE
            else:
                to, said = plain(state, c)
            go[state * CLASSES + c], out[state * CLASSES + c] = to, said
    return go, out


def compose(maps: np.ndarray) -> np.ndarray:
    """Inclusive prefix scan of state maps: row i becomes map i after ... after map 0."""
    maps, reach = maps.copy(), 1
    while reach < len(maps):
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    return maps


def split_words(classes: np.ndarray) -> np.ndarray:
    """True where a word starts; the stream must end with a blank."""
    n = len(classes)
    lanes = -(-n // CHUNK)
    steps = np.zeros((lanes, CHUNK), np.uint8)
    steps.reshape(-1)[:n] = classes
    steps = np.ascontiguousarray(steps.T)
    state = np.repeat(np.arange(8, dtype=np.uint8)[:, None], lanes, axis=1)
    for row in steps:
        state = GO[state * np.uint8(CLASSES) + row]
    entry = np.zeros(lanes, np.uint8)
    entry[1:] = compose(np.ascontiguousarray(state.T))[:-1, IN_BLANK]
    said = np.empty_like(steps)
    for t, row in enumerate(steps):
        cell = entry * np.uint8(CLASSES) + row
        said[t], entry = OUT[cell], GO[cell]
    said = np.ascontiguousarray(said.T).reshape(-1)[:n]
    starts = (said & HERE).astype(bool)
    starts[:-1] |= (said[1:] & BEFORE).astype(bool)
    return starts


GO, OUT = _splitter()


def _byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    names = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [names[b] for b in range(256)]


class Merges:
    """Vocabulary and merge ranks, read from a tokenizer file."""

    def __init__(self, model: dict):
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        byte_of = {c: b for b, c in enumerate(_byte_characters())}
        self.rank, self.born, self.halves = {}, {}, {}
        for r, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.rank[vocab[left], vocab[right]] = r
            if self.born.setdefault(vocab[left + right], r) == r:
                self.halves[vocab[left + right]] = vocab[left], vocab[right]
        self.children: list[dict[int, int]] = [{}]
        self.token: dict[tuple[int, bool], int] = {}
        self.width = np.zeros(max(vocab.values()) + 1, np.int32)
        for text, i in vocab.items():
            last = text.endswith(end)
            node, body = 0, text[:-len(end)] if last else text
            for c in body:
                at = self.children[node]
                if byte_of[c] not in at:
                    at[byte_of[c]] = len(self.children)
                    self.children.append({})
                node = at[byte_of[c]]
            self.token[node, last] = i
            self.width[i] = len(body)
        self.seams: dict[tuple[int, int], bool] = {}

    def seam_holds(self, left: int, right: int) -> bool:
        """Whether no merge ever crosses the seam between two adjacent tokens."""
        if (left, right) not in self.seams:
            self.seams[left, right] = self._seam_holds(left, right)
        return self.seams[left, right]

    def _seam_holds(self, left: int, right: int) -> bool:
        # Undo merges from the latest on; a and b touch the seam until they
        # are merged outwards at ranks a_until and b_until.
        a, b, a_until, b_until = left, right, float("inf"), float("inf")
        while True:
            r = self.rank.get((a, b))
            if r is not None and r < a_until and r <= b_until:
                return False
            a_born, b_born = self.born.get(a, -1), self.born.get(b, -1)
            if a_born < 0 and b_born < 0:
                return True
            if a_born > b_born:
                a_until, a = a_born, self.halves[a][1]
            else:
                b_until, b = b_born, self.halves[b][0]


class Transitions:
    """Target and gain of the transitions met so far, found for many cells at once.

    A hash table: a transducer uses about one in fifty cells of its full table.
    """

    def __init__(self, slots: int = 1 << 12):
        self.used = 0
        self.cells = np.full(slots, -1, np.int64)
        self.to, self.gain = np.zeros(slots, np.int32), np.zeros(slots, np.int8)

    def find(self, cells: np.ndarray) -> np.ndarray:
        """Slot of each cell; an empty one if its transition is not known."""
        last = len(self.cells) - 1
        at = (cells * 0x9E3779B1 >> 16) & last
        held = self.cells[at]
        wrong = np.flatnonzero((held != cells) & (held >= 0))
        while len(wrong):
            at[wrong] = (at[wrong] + 1) & last
            held = self.cells[at[wrong]]
            wrong = wrong[(held != cells[wrong]) & (held >= 0)]
        return at

    def add(self, cell: int, to: int, gain: int) -> None:
        if 4 * self.used > len(self.cells):
            old, full = (self.cells, self.to, self.gain), self.cells >= 0
            self.__init__(2 * len(self.cells))
            for c, t, g in zip(*(x[full].tolist() for x in old)):
                self.add(c, t, g)
        at = (cell * 0x9E3779B1 >> 16) & (len(self.cells) - 1)
        while self.cells[at] >= 0:
            at = (at + 1) & (len(self.cells) - 1)
        self.cells[at], self.to[at], self.gain[at] = cell, to, gain
        self.used += 1


class MergeTransducer:
    """Token counts and last tokens of words over a fixed byte alphabet."""

    def __init__(self, merges: Merges, alphabet: Sequence[int]):
        self.merges, self.alphabet = merges, list(alphabet)
        self.columns = np.zeros(256, np.int64)
        self.columns[self.alphabet] = np.arange(len(self.alphabet))
        self.reset()

    def reset(self) -> None:
        # What a state knows: triples of trie node, token before it and token count, as bytes to save memory.
        self.states = {array("i", (0, -1, 0)).tobytes(): 0}
        self.entries = list(self.states)
        self.last = np.full(1024, -1, np.int32)
        # Within a word to the next state, at its end to its last token.
        self.go, self.end = Transitions(), Transitions()

    def _compile(self, cell: int, ends: bool) -> None:
        """Work out one transition from what its state knows of the prefix."""
        state, column = divmod(int(cell), len(self.alphabet))
        byte, m, found, grown = self.alphabet[column], self.merges, None, []
        known = iter(array("i", self.entries[state]))
        for node, before, count in zip(known, known, known):
            to = m.children[node].get(byte)
            if to is None:
                continue
            if not ends and m.children[to]:
                grown.append((to, before, count))
            token = m.token.get((to, ends))
            if found is None and token is not None and (before < 0 or m.seam_holds(before, token)):
                found = token, count + 1
        token, count = found
        if ends:
            self.end.add(cell, token, count)
            return
        key = array("i", [*chain.from_iterable((n, b, c - count) for n, b, c in grown), 0, token, 0]).tobytes()
        if key not in self.states:
            self.states[key] = len(self.entries)
            self.entries.append(key)
            if len(self.entries) > len(self.last):
                self.last = np.concatenate([self.last, np.full_like(self.last, -1)])
            self.last[self.states[key]] = token
        self.go.add(cell, self.states[key], count)

    def _look(self, cells: np.ndarray, ends: bool) -> tuple[np.ndarray, np.ndarray]:
        """Target and gain of each cell's transition; new ones are compiled first."""
        table = self.end if ends else self.go
        at = table.find(cells)
        missing = table.cells[at] < 0
        if missing.any():
            for cell in np.unique(cells[missing]).tolist():
                self._compile(cell, ends)
            at = table.find(cells)
        return table.to[at], table.gain[at]

    def run(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, tokens: np.ndarray | None) -> np.ndarray:
        """Token count of each word; ``tokens`` gets the last token at every byte."""
        if len(self.states) > MAX_STATES:
            self.reset()
        w = len(self.alphabet)
        order = np.argsort(-np.minimum(lengths, 32000).astype(np.int16), kind="stable")
        if len(order) and lengths[order[0]] >= 32000:
            order = np.argsort(-lengths, kind="stable")
        at, left = starts[order], lengths[order]
        counts, state = np.zeros(len(at), np.int32), np.zeros(len(at), np.int64)
        live = np.searchsorted(-left, -np.arange(1, (left[0] if len(left) else 0) + 2), side="right")
        for t in range(len(live) - 1):
            n, more = live[t], live[t + 1]
            cells = state[:n] * w + self.columns[data[at[:n] + t]]
            if more < n:
                last, gain = self._look(cells[more:], True)
                counts[more:n] += gain
                if tokens is not None:
                    tokens[at[more:n] + t] = last
            if more:
                to, gain = self._look(cells[:more], False)
                counts[:more] += gain
                state[:more] = to
                if tokens is not None:
                    tokens[at[:more] + t] = self.last[to]
        out = np.empty_like(counts)
        out[order] = counts
        return out


class WordTokenizer:
    """Counts and ids of whole texts, equal to the library's for the same file."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(spec)
        loaded = json.loads(spec)
        merges = Merges(loaded["model"])
        self.special = [t["content"] for t in loaded["added_tokens"]]
        self.lower = np.full(SAFE + 1, SAFE, np.uint32)
        self.kinds = np.zeros(SAFE + 1, np.uint8)
        self._learn_characters()
        letters = [*range(ord("a"), ord("z") + 1), *range(0x80, 0xC0), *range(0xC2, 0xCA)]
        self.is_letter = np.isin(np.arange(256), letters)
        self.words, self.marks = MergeTransducer(merges, letters), MergeTransducer(merges, range(256))
        self.width = merges.width

    def _learn_characters(self) -> None:
        """Lower case and class of each character below ``SAFE``, asked of the library."""
        cut = self.library.pre_tokenizer.pre_tokenize_str
        for code in range(SAFE):
            c = chr(code)
            low = self.library.normalizer.normalize_str(c)
            if len(low) != 1 or ord(low) >= SAFE:
                continue
            self.lower[code] = ord(low)
            pieces = len(cut(low + low))
            self.kinds[code] = (BLANK if not pieces or low == " " else NUMBER if pieces == 2 else
                                LETTER if len(cut("a" + low)) == 1 else OTHER)
        for kind, members in ((QUOTE, "'"), (SHORT, "stmd"), (NEEDS_E, "rv"), (NEEDS_L, "l"), (LETTER_E, "e")):
            for c in members + members.upper():
                self.kinds[ord(c)] = kind

    def _foreign(self, text: str, codes: np.ndarray, lower: np.ndarray) -> list[tuple[int, int]]:
        """Blank-separated pieces that the library must code, as character ranges."""
        odd = np.flatnonzero(lower == SAFE)
        marks = []
        for special in self.special:
            i = text.find(special)
            while i >= 0:
                marks.append(i)
                i = text.find(special, i + 1)
        if marks:
            odd = np.union1d(odd, marks)
        if not len(odd):
            return []
        blanks = np.flatnonzero((codes == 32) | (codes == 10))
        after = np.unique(np.searchsorted(blanks, odd))
        return [(int(blanks[i - 1]) + 1 if i else 0, int(blanks[i])) for i in after]

    def _run(self, texts: list[str], with_ids: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Tokens per text and, if asked, all ids in order."""
        text = "\n".join([*texts, ""])
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        near = np.minimum(codes, SAFE)
        lower = self.lower[near]
        foreign = self._foreign(text, codes, lower)
        for a, b in foreign:
            near[a:b] = lower[a:b] = 32
        kinds = self.kinds[near]
        ends = np.cumsum([len(t) + 1 for t in texts])
        wide = np.flatnonzero(lower >= 0x80)
        if len(wide):
            data = np.frombuffer(lower.tobytes().decode("utf-32-le").encode(), np.uint8)
            tails = wide + np.arange(1, len(wide) + 1)
            spread = np.full(len(data), TAIL, np.uint8)
            lead = np.ones(len(data), bool)
            lead[tails] = False
            spread[lead] = kinds
            kinds, at_byte = spread, lambda p: p + np.searchsorted(wide, p)
        else:
            data, at_byte = lower.astype(np.uint8), lambda p: p
        ends = at_byte(ends)
        first = split_words(kinds)
        # A byte ends a word if the next one is blank or starts another word.
        solid = kinds != BLANK
        starts = np.flatnonzero(first)
        closes = np.flatnonzero(solid[:-1] & (first[1:] | ~solid[1:]))
        lengths = closes - starts + 1
        tokens = np.zeros(len(data), np.int32) if with_ids else None
        counts = np.zeros(len(starts), np.int64)
        plain = self.is_letter[data[starts]] & (kinds[starts] != OTHER) & (kinds[starts] != NUMBER)
        for machine, chosen in ((self.words, np.flatnonzero(plain)), (self.marks, np.flatnonzero(~plain))):
            counts[chosen] = machine.run(data, starts[chosen], lengths[chosen], tokens)
        total = np.concatenate([[0], np.cumsum(counts)])
        per_text = np.diff(np.concatenate([[0], total[np.searchsorted(starts, ends)]]))
        ids = None
        if with_ids:
            shut, at, begin = np.zeros(len(data), bool), closes, starts
            while len(at):
                shut[at] = True
                at = at - self.width[tokens[at]]
                live = at >= begin
                at, begin = at[live], begin[live]
            places = np.flatnonzero(shut)
            ids = tokens[places]
        if foreign:
            coded = [e.ids for e in self.library.encode_batch([text[a:b] for a, b in foreign], add_special_tokens=False)]
            where = at_byte(np.array([a for a, _ in foreign]))
            np.add.at(per_text, np.searchsorted(ends, where, side="right"), [len(c) for c in coded])
            if with_ids:
                ids = np.insert(ids, np.repeat(np.searchsorted(places, where), [len(c) for c in coded]),
                                np.concatenate([np.array(c, np.int32) for c in coded]))
        return per_text, ids

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        return self._run(texts, False)[0]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, without special tokens added."""
        per_text, ids = self._run(texts, True)
        return np.split(ids.astype(np.uint32), np.cumsum(per_text)[:-1])


def load(spec: str) -> WordTokenizer:
    """The compiled tokenizer; kept by the process, so later tasks reuse its transitions."""
    return keep_tables(spec, lambda: WordTokenizer(spec))


def read_spec(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the word tokenizer in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
