-- The function lookup with its leading zeros restored.
SELECT repeat('0', 3 - length(subfunction_code)) || subfunction_code AS subfunction_code,
    repeat('0', 3 - length(function_code)) || function_code AS function_code, function_title
FROM budget_functions
