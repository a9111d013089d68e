"""A plain version of conversation repair: every sequence of edits, cheapest first."""

import re
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise


def repair(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of one conversation's (turn, role, text) in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows))
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, said, out = heappop(queue)
        if k == len(rows) and re.fullmatch("(s?(ua)+)?", said):
            break
        state = (k, len(said) and said[-1])
        if state in visited or not re.fullmatch("s?(ua)*u?", said):
            continue
        visited.add(state)
        for r in ("user", "assistant"):
            heappush(queue, (cost + 2, audit + "I", k, said + r[0], (*out, f"{r}:")))
        if k < len(rows):
            _, role, text = rows[k]
            more = faults[k] == "truncated"
            heappush(queue, (cost + 3, audit + "D", k + 1, said, out))
            if faults[k] in ("", "truncated"):
                if role:
                    heappush(queue, (cost + more, audit + "K", k + 1, said + role[0], (*out, f"{role}:{text}")))
                for r in ("user", "assistant"):
                    heappush(queue, (cost + 2 + more, audit + "R", k + 1, said + r[0], (*out, f"{r}:{text}")))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(out).encode()).hexdigest()
