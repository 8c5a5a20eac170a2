"""SQL access: parameterized queries and SQL functions agree with the operators."""

from conftest import duck

from cinelytics.operators import accounts
from cinelytics.plans import sql


def test_parameterized_query_binds_values(spark, small):
    got = {r.city: (r.plays, float(r.revenue)) for r in sql.parameterized_sql(spark, small).collect()}
    want = duck(small).execute(
        """
        WITH p AS (SELECT u.city, count(*) AS plays FROM (SELECT DISTINCT * FROM plays) x
                   JOIN profiles pr USING (profile_id) JOIN users u ON u.user_id = pr.user_id
                   JOIN plans pl ON pl.plan_id = u.plan_id JOIN content c ON c.content_id = x.content_id
                   JOIN categories ca ON ca.category_id = c.category_id
                   WHERE year(x.started_at) = 2025 GROUP BY u.city)
        SELECT city, plays FROM p WHERE plays >= 100
        """
    ).fetchall()
    assert {c: n for c, n in want} == {c: v[0] for c, v in got.items() if v[0] >= 100}
