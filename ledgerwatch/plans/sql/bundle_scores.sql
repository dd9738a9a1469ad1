-- Every bundle applied to each row of a table called "model_inputs", which has an id and the 24 features.
WITH named AS (
    SELECT id, map(list(name), list(x)) AS supplied
    FROM (UNPIVOT model_inputs ON COLUMNS(* EXCLUDE (id)) INTO NAME name VALUE x)
    GROUP BY id
), aligned AS (
    SELECT id, bundle.model_name, bundle.intercept, [f.weight FOR f IN bundle.features] AS weights,
        [coalesce(supplied[f.name], 0) FOR f IN bundle.features] AS inputs,
        [
            (coalesce(supplied[f.name], 0) - coalesce(f.mean, 0)) / coalesce(nullif(f.scale, 0), 1)
            FOR f IN bundle.features
        ] AS scaled_inputs
    FROM (SELECT *, unnest((SELECT list(b) FROM model_bundles b)) AS bundle FROM named)
)
SELECT id, model_name, inputs, scaled_inputs,
    1 / (1 + exp(-(intercept + list_inner_product(weights, scaled_inputs)))) AS score, (score >= 0.4)::INT AS pred
FROM aligned
