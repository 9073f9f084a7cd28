SELECT t.label AS actual, coalesce(arg_min(r.label, r.rule_id), 'Other') AS predicted
FROM titled t LEFT JOIN keyword_rules r ON r.rule_set = 'feed_country' AND contains(lowered(t.title), r.keyword)
GROUP BY t.article_id, t.label
