SELECT id AS rule_id, rule_name, rule_domain, check_type, action
FROM dq_rules
WHERE active_flag
