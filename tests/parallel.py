"""Run slow parametrized test cases concurrently, since one small Spark job uses few cores."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from functools import wraps

MAX_CONCURRENCY = 6


def side_by_side(check):
    """Run all selected cases of a parametrized test concurrently and report each separately.

    Each case gets its own cloned SparkSession and ``tmp_path``; other fixtures are shared.
    """
    futures: dict[str, Future] = {}
    param_names = list(inspect.signature(check).parameters)

    def build_kwargs(item, request) -> dict:
        overrides = {
            "spark": _clone_session(request.getfixturevalue("spark")),
            "tmp_path": request.getfixturevalue("tmp_path_factory").mktemp("case"),
            **item.callspec.params,
        }
        return {
            name: (
                overrides[name] if name in overrides else request.getfixturevalue(name)
            )
            for name in param_names
        }

    @wraps(check)
    def wrapper(request, **_):
        if not futures:
            cases = [item for item in request.session.items if item.function is wrapper]
            with ThreadPoolExecutor(MAX_CONCURRENCY) as pool:
                for item in cases:
                    futures[item.nodeid] = pool.submit(
                        check, **build_kwargs(item, request)
                    )
        futures[request.node.nodeid].result()

    wrapper.__signature__ = inspect.Signature(
        [
            inspect.Parameter(name, inspect.Parameter.KEYWORD_ONLY)
            for name in ("request", *param_names)
        ]
    )
    return wrapper


def _clone_session(spark):
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
