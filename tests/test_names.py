"""Names that differ in case, spacing or Unicode form get one spelling."""

from shelfscope.plans import names
from tests.builders import typed_sales


def test_names_take_their_most_common_spelling(spark):
    rows = [{"brand": b, "business": "caf\u00e9", "category": c, "amount": float(i)} for i, (b, c) in enumerate([
        ("Tea Co", "a"), ("Tea Co", "A"), ("TEA  CO ", None), (None, "b"), ("Teá Co", "B"), ("Teá co", "B")])]
    rows.append({"business": "café", "brand": "Tea Co", "category": "Tea  co", "amount": 6.0})
    sales = typed_sales(spark, rows).repartition(3)
    replaced = names.replaced_spellings(sales)
    assert {tuple(r) for r in replaced.collect()} == {
        ("brand", "TEA  CO ", "Tea Co"), ("brand", "Teá Co", "Teá co"), ("business", "café", "caf\u00e9"),
        ("category", "a", "A"), ("category", "b", "B")}
    # The sales were counted once; what follows reads the counts.
    assert replaced.inputFiles() and all("counted-spellings" in f for f in replaced.inputFiles())
    harmonized = names.with_usual_spellings(sales, replaced)
    assert harmonized.schema == sales.schema
    assert [(r.brand, r.business, r.category) for r in harmonized.orderBy("amount").collect()] == [
        ("Tea Co", "caf\u00e9", "A"), ("Tea Co", "caf\u00e9", "A"), ("Tea Co", "caf\u00e9", None), (None, "caf\u00e9", "B"),
        ("Teá co", "caf\u00e9", "B"), ("Teá co", "caf\u00e9", "B"), ("Tea Co", "caf\u00e9", "Tea  co")]
    assert names.replaced_spellings(harmonized).collect() == []
