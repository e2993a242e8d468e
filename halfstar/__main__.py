from halfstar.cli import main

main()
