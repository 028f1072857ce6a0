"""Run many small queries concurrently, since query planning dominates their runtime."""

from concurrent.futures import ThreadPoolExecutor


def get_selected_names(request):
    """Return the `name` parameters of the selected tests that use the fixture being set up."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return {
        item.callspec.params.get("name")
        for item in test_items
        if hasattr(item, "callspec")
    }


def run_queries(spark, queries, names, data_dir):
    """Run the named queries eagerly. Return a getter that fetches any query's rows or raises."""

    def run_query(name):
        return queries[name](spark.newSession(), data_dir).collect()

    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(run_query, name) for name in queries if name in names
        }
    return lambda name: futures[name].result() if name in futures else run_query(name)
