SELECT model_name, position, features[position] AS feature, center[position] AS center,
       spread[position] AS spread, origin[position] AS origin,
       [axis[position] FOR axis IN axes] AS loadings
FROM shop_segment_models, generate_series(1, len(features)) positions(position)
