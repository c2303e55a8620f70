SELECT set_id, theta FROM param_sets WHERE len(theta) = 4
