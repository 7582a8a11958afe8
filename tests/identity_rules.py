"""A direct restatement of the identity rules over pandas frames, used as a brute-force check."""

from collections import defaultdict, deque
from xml.parsers import expat

CAP = 256


def key(s):
    return None if s is None else s.rstrip(" ").lower()


def rename_entries(doc):
    """(old, new) of each rename element of a document; None if it is not well-formed."""
    out = []

    def start(name, attrs):
        if (name.split(":")[-1] == "AuditEntryValue" and attrs.get("name") == "UsernameAudit.Property"
                and "oldValue" in attrs and "newValue" in attrs):
            out.append((attrs["oldValue"][:CAP], attrs["newValue"][:CAP]))

    level = [0]
    extra = []

    def open_(name, attrs):
        level[0] += 1
        start(name, attrs)

    def close(name):
        level[0] -= 1

    def outside(*args):
        if level[0] == 0:
            extra.append(args)

    p = expat.ParserCreate(encoding="UTF-8")
    p.StartElementHandler = open_
    p.EndElementHandler = close
    p.CommentHandler = p.ProcessingInstructionHandler = p.StartDoctypeDeclHandler = outside
    if doc.startswith("\ufeff"):
        return None
    try:
        p.Parse(doc.encode("utf-8"), True)
    except expat.ExpatError:
        return None
    return None if extra else out


def all_renames(audit):
    rows = audit[(audit.object_type == 2) & (audit.event_type == 1) & audit.event_data.notna()]
    pairs = set()
    for d in rows.event_data:
        for e in rename_entries(d) or []:
            pairs.add(e)
    return pairs


def rename_history(accounts, audit):
    by_key = defaultdict(set)
    for uid, name in zip(accounts.uid, accounts.name):
        if name is not None:
            by_key[key(name)].add(uid)
    best = {}
    for old, new in all_renames(audit):
        for uid in by_key.get(key(new), ()):
            k = (uid, key(old))
            best[k] = min(best.get(k, old), old)
    return {(uid, v) for (uid, _), v in best.items()}


def user_aliases(accounts, audit):
    cands = defaultdict(list)
    for r in accounts.itertuples():
        for v in (r.name, r.email, r.shortname):
            cands[r.uid].append(None if v is None else v[:CAP])
    for uid, old in rename_history(accounts, audit):
        cands[uid].append(old[:CAP])
    out = set()
    for uid, vs in cands.items():
        groups = defaultdict(list)
        for v in vs:
            groups[key(v)].append(v)
        for k, g in groups.items():
            out.add((uid, None if k is None else min(x for x in g if x is not None)))
    return out


def user_activity(accounts, audit):
    aliases = user_aliases(accounts, audit)
    uids_by_key = defaultdict(set)
    for uid, m in aliases:
        if m is not None:
            uids_by_key[key(m)].add(uid)
    acc = {}
    a = audit[(audit.object_type == 2) & audit.object_name.notna()]
    for r in a.itertuples():
        for uid in uids_by_key.get(key(r.object_name), ()):
            s = acc.setdefault(uid, {"login": None, "logout": None, "created": None,
                                     "cobj": None, "cinit": None})
            t = None if r.event_logged_date is None or r.event_logged_date != r.event_logged_date \
                else r.event_logged_date

            def mx(x, y):
                return y if x is None else (x if y is None else max(x, y))

            def mn(x, y):
                return y if x is None else (x if y is None else min(x, y))
            if r.event_type == 3:
                s["login"] = mx(s["login"], t)
            elif r.event_type == 4:
                s["logout"] = mx(s["logout"], t)
            elif r.event_type == 0:
                s["created"] = mn(s["created"], t)
                s["cobj"] = mn(s["cobj"], r.object_name)
                s["cinit"] = mn(s["cinit"], r.user_initiated)
    return acc


def rename_chains(accounts, audit):
    edges = defaultdict(set)
    spell = defaultdict(set)
    for old, new in all_renames(audit):
        edges[key(new)].add(key(old))
        spell[(key(new), key(old))].add(old)
    out = set()
    for uid, name in zip(accounts.uid, accounts.name):
        if name is None:
            continue
        start = key(name)
        hops = {start: 0}
        q = deque([start])
        while q:
            n = q.popleft()
            for o in edges.get(n, ()):
                if o not in hops:
                    hops[o] = hops[n] + 1
                    q.append(o)
        for k, h in hops.items():
            if h == 0:
                continue
            names = [s for n in hops for s in spell.get((n, k), ())]
            out.add((uid, min(names), h))
    return out


def components(aliases):
    by_key = defaultdict(set)
    for uid, m in aliases:
        if m is not None:
            by_key[key(m)].add(uid)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for us in by_key.values():
        if len(us) >= 2:
            us = sorted(us)
            for u in us[1:]:
                a, b = find(us[0]), find(u)
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for u in list(parent):
        groups[find(u)].add(u)
    return {(u, min(g), len(g)) for g in groups.values() if len(g) >= 2 for u in g}
