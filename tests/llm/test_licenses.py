from clinicflow.llm.licenses import TEMPLATES, document_licenses, find_licenses, whole_texts


def found(spark, texts):
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "i int, text string, licenses int")
    return [[x.license for x in r.licenses] for r in find_licenses(df).orderBy("i").collect()]


def test_each_template_is_itself(spark):
    assert found(spark, [text for text, _ in TEMPLATES.values()]) == [[k] for k in TEMPLATES]


def test_whole_texts_and_headers_without_a_name(spark):
    texts = whole_texts()
    assert found(spark, [f"Some made-up prose.\n\n{t}" for t in texts.values()]) == [[k] for k in texts]
    mit = texts["MIT"][texts["MIT"].index("Permission is hereby"):]
    bsd = texts["BSD-3-Clause"][texts["BSD-3-Clause"].index("Redistribution and use"):]
    assert "MIT " not in mit and "BSD" not in bsd
    headers = ["\n".join(f"# {line}".rstrip() for line in t.split("\n")) + "\nimport os" for t in (mit, bsd)]
    assert found(spark, headers) == [["MIT"], ["BSD-3-Clause"]]


def test_wording_decides_between_versions(spark, odd_texts):
    prose = "Some made-up prose about nothing at all."
    texts = [f"{prose}\nLicensed under the Apache License, Version 2.0.\n{prose}", "Licensed under the Apache License, Version 1.1.",
             "This work is licensed under the GNU General Public License, version 3.", "released UNDER the mit license",
             "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "She got her driving licence in May.",
             f"Released under the MIT License.\n{prose}\nLicensed under CC BY-SA 4.0."]
    assert found(spark, texts) == [["Apache-2.0"], [None], ["GPL-3.0"], ["MIT"], ["CC-BY-NC-4.0"], ["CC-BY-4.0"], [None], ["MIT", "CC-BY-SA-4.0"]]
    assert found(spark, odd_texts) == [[]] * len(odd_texts)


def test_notices_in_documents(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    notices = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
               "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Released under the MIT License.": "MIT"}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_licenses(spark, folder).collect()
    assert {r.doc_id: r.license_ids for r in rows} == {i: sorted({k for n, k in notices.items() if n in t}) for i, t in texts.items()}
