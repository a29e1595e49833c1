SELECT * FROM {{owner_milestones}} m
