-- Standard RxNorm ingredients of the study agents, names matched without case.
WITH agents(ingredient, drug_class) AS (VALUES ('methotrexate', 'DMARD'), ('hydroxychloroquine', 'DMARD'),
  ('sulfasalazine', 'DMARD'), ('leflunomide', 'DMARD'), ('adalimumab', 'biologic'), ('etanercept', 'biologic'),
  ('infliximab', 'biologic'), ('rituximab', 'biologic'), ('tocilizumab', 'biologic'), ('abatacept', 'biologic'))
SELECT c.concept_id, a.ingredient, a.drug_class FROM concept c JOIN agents a ON lower(c.concept_name) = a.ingredient
WHERE c.vocabulary_id = 'RxNorm' AND c.concept_class_id = 'Ingredient' AND c.standard_concept = 'S'
