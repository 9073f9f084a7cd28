SELECT *, min(rule_id) OVER (PARTITION BY rule_set, label) AS precedence FROM keyword_rules
