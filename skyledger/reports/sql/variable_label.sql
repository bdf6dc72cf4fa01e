-- An expression: the display name of `variable`, which is its column's name without the unit.
replace(regexp_replace(variable, '_[a-z]+$', ''), '_', ' ')
