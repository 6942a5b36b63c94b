import itertools

from pyspark.sql import functions as F

from clinicflow.llm.toxicity import (LexiconAutomaton, ToxicityModel, is_quoted, score_toxicity, toxicity_scores,
                                     train_toxicity)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i] + [0] * len(b) if not (old := row) else [i, *itertools.repeat(0, len(b))]
        for j, y in enumerate(b, 1):
            row[j] = min(old[j] + 1, row[j - 1] + 1, old[j - 1] + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    terms = ["abcab", "abcba", "bbbbbc", "cab", "aacaac"]
    automaton = LexiconAutomaton(terms)
    for n in range(2, 8):
        for letters in itertools.islice(itertools.product("abcd", repeat=n), 0, None, 3 if n > 5 else 1):
            word = "".join(letters)
            near = min((d, t) for t in terms if (d := distance(word, t)) == 0 or len(t) >= 5 or d > 1)
            assert automaton.match(word) == ((near[1], near[0]) if near[0] <= 1 else None), word


def test_scores_of_made_up_texts(spark, odd_texts):
    model = ToxicityModel({"nasty": 0.9}, {"nasty": 0.8}, 0.01)
    rows = [(t, "old") for t in [*odd_texts, "You NASTY one", "you nastty one", 'they wrote "nasty" there', "“so nasty”"]]
    found = {r.text: r for r in score_toxicity(spark.createDataFrame(rows, "text string, toxicity string"), model).collect()}
    assert found["You NASTY one"].toxicity > 0.9 and found["You NASTY one"].toxic_terms == ["nasty"]
    assert found["you nastty one"].toxicity > 0.7
    assert found['they wrote "nasty" there'].toxicity < 0.5 and found["“so nasty”"].toxicity < 0.5
    assert all(found[t].toxicity == 0.01 for t in odd_texts)


def test_quotation_needs_both_marks_in_one_line():
    assert is_quoted('a "b c" d', 3, 4) and not is_quoted('"a" b "c"', 4, 5) and not is_quoted('"a\nb"', 3, 4)


def test_held_out_accuracy(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    both = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count()
    n = {(r.toxic, r.predicted): r["count"] for r in both.collect()}
    assert n[1, 1] >= 0.85 * (n[1, 1] + n.get((1, 0), 0))
    assert n.get((0, 1), 0) <= 0.01 * n[0, 0]


def test_without_labels_or_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    odd = labels.withColumn("toxic", F.lit(None).cast("int"))
    assert score_toxicity(docs, train_toxicity(docs, odd)).agg(F.max("toxicity")).first()[0] < 0.5
    assert train_toxicity(docs.limit(0), labels).exact == {}
