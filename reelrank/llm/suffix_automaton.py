"""A word-level suffix automaton (Blumer et al., 1985) over multiple documents."""

from collections.abc import Iterable, Iterator

# Per state: transitions, suffix link, longest match length and smallest matching document id.
# These are plain lists so that an executor can unpickle a broadcast without this package.
Automaton = tuple[list[dict[bytes, int]], list[int], list[int], list[int]]

# Words are never empty, so this separator prevents matches across passage boundaries.
SEPARATOR = b""


def build_automaton(passages: Iterable[tuple[int, bytes]]) -> Automaton:
    """Build an automaton that matches every word sequence in the ``(doc_id, text)`` passages."""
    transitions = [{}]
    link = [-1]
    length = [0]
    first_doc = [0]
    last = 0
    for doc_id, text in sorted(passages):
        for word in [*text.split(), SEPARATOR]:
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            length.append(length[state] + 1)
            first_doc.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = link[state]
            if state < 0:
                continue
            if length[target] == length[state] + 1:
                link[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            link.append(link[target])
            length.append(length[state] + 1)
            first_doc.append(first_doc[target])
            link[target] = link[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = link[state]
    return transitions, link, length, first_doc


def matching_statistics(
    automaton: Automaton, text: bytes, doc_id: int
) -> Iterator[int]:
    """Yield the longest match length ending at each word, among documents with id < ``doc_id``."""
    transitions, link, length, first_doc = automaton
    state = match_length = 0
    for word in text.split():
        while True:
            target = transitions[state].get(word)
            if target and first_doc[target] < doc_id:
                state, match_length = target, match_length + 1
                break
            if not state:
                break
            state = link[state]
            match_length = length[state]
        yield match_length


def maximal_spans(
    match_lengths: Iterable[int], min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the maximal ``[start, end)`` spans covered by matches of at least ``min_words``."""
    start = end = -1
    for match_end, match_length in enumerate(match_lengths, 1):
        if match_length >= min_words:
            if match_end - match_length > end:
                if end >= 0:
                    yield start, end
                start = match_end - match_length
            end = match_end
    if end >= 0:
        yield start, end
