"""Dictionary building and redirect chains against brute-force walks of small graphs."""

from __future__ import annotations

from nerforge.operators.entities import (build_dictionary, closure_dictionary,
                                         resolve_redirect_chains)

EDGES = [("a", "b"), ("b", "c"), ("c", "d"),      # chain a -> b -> c -> d
         ("x", "y"), ("y", "x"),                  # two-node cycle
         ("p", "q"), ("p", "r"), ("r", "s"),      # branches: p reaches q (1 hop) and s (2)
         ("m", "n"), ("m", "n"),                  # repeated line
         ("u", "x")]                              # leads into the cycle


def brute_resolve(edges):
    out = {}
    graph = {}
    for a, t in edges:
        graph.setdefault(a, set()).add(t)
    for alias in graph:
        best = None
        frontier, seen, hops = {alias}, {alias}, 0
        while frontier:
            hops += 1
            nxt = set()
            for node in frontier:
                for t in graph.get(node, ()):
                    if t not in graph:
                        cand = (t, hops)
                        best = cand if best is None or cand < best else best
                    elif t not in seen:
                        nxt.add(t)
            seen |= nxt
            frontier = nxt
        out[alias] = (best[0], best[1], False) if best else (None, None, True)
    return out


def triples(spark, rows):
    return spark.createDataFrame([(i, s, "p", o) for i, (s, o) in enumerate(rows)],
                                 "line_no bigint, subject string, predicate string, object string")


def test_resolve_matches_brute_force(spark):
    got = {r.alias: (r.final, r.hops, r.cycle) for r in resolve_redirect_chains(triples(spark, EDGES)).collect()}
    assert got == brute_resolve(EDGES)
    assert got["a"] == ("d", 3, False)
    assert got["x"][2] and got["u"][2]


def test_long_chains_and_forks(spark):
    edges = [(f"n{k:03}", f"n{k + 1:03}") for k in range(100)]
    edges += [("f1", "n090"), ("f1", "f2"), ("f2", "a_end"), ("f2", "f1"), ("g", "f1"), ("h1", "h2"), ("h2", "h1"), ("h2", "h3"), ("h3", "h2")]
    got = {r.alias: (r.final, r.hops, r.cycle) for r in resolve_redirect_chains(triples(spark, edges)).collect()}
    assert got == brute_resolve(edges)
    assert got["n000"] == ("n100", 100, False) and got["g"] == ("a_end", 3, False) and got["h1"][2]
    assert resolve_redirect_chains(triples(spark, edges).limit(0)).count() == 0


def test_dictionary_is_a_bag(spark):
    o = "http://dbpedia.org/ontology/"
    types = triples(spark, [("d", o + "Person"), ("d", o + "Person"), ("d", o + "Athlete"),
                            ("q", o + "Place"), ("s", "http://schema.org/Place")])
    redirects = triples(spark, [("c", "d"), ("p", "q"), ("a", "b")])
    got = sorted(tuple(r) for r in build_dictionary(types, redirects).collect())
    assert got == [("c", "Person"), ("c", "Person"), ("d", "Person"), ("d", "Person"),
                   ("p", "Place"), ("q", "Place")]
    closure = sorted(tuple(r) for r in closure_dictionary(types, triples(spark, EDGES)).collect())
    assert ("a", "Person") in closure and ("b", "Person") in closure and ("c", "Person") in closure
    assert ("p", "Place") in closure and not any(e in ("x", "y", "u") for e, _ in closure)


def test_classes_and_aliases_per_entity(spark):
    from nerforge.operators.entities import aliases_per_entity, multi_class_entities
    o = "http://dbpedia.org/ontology/"
    types = triples(spark, [("d", o + "Person"), ("d", o + "Place"), ("e", o + "Place"), ("e", o + "Place"), ("f", o + "Work")])
    redirects = triples(spark, [("x", "d"), ("w", "d"), ("w", "d"), ("v", "f"), ("u", "x")])
    multi = multi_class_entities(build_dictionary(types, redirects), redirects)
    assert sorted(tuple(r) for r in multi.collect()) == [("d", ["Person", "Place"], False), ("w", ["Person", "Place"], True), ("x", ["Person", "Place"], True)]
    assert [tuple(r) for r in aliases_per_entity(types, redirects).collect()] == [("d", 2, ["w", "x"])]
